"""BI export jobs over the raw voter export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reshape
from ..sources.tables import Warehouse

DATE_COLUMNS = ["registration_date", "date_of_birth"]


def bi_iso_dates(spark: SparkSession, base: str) -> DataFrame:
    """The raw voter export with its date columns as ISO text, names sanitised."""
    return reshape.bi_export(Warehouse(spark, base).raw_voter_rows, "dates", cols=DATE_COLUMNS)


def bi_split_fips(spark: SparkSession, base: str) -> DataFrame:
    """Voter ids, precincts and registration dates with county FIPS split into state and county."""
    raw = Warehouse(spark, base).raw_voter_rows.select("voter_id", "county_fips", "precinct_id", "registration_date")
    return reshape.bi_export(raw, "fips", col="county_fips")


def _iso(c: str) -> str:
    guards = [
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", f"try_strptime({c}, '%Y-%m-%d')"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", f"try_strptime({c}, '%m/%d/%Y')"),
        ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", f"try_strptime({c}, '%m-%d-%Y')"),
        ("[0-9]{8}", f"try_strptime(substr({c}, 1, 4) || '-' || substr({c}, 5, 2) || '-' || substr({c}, 7, 2), '%Y-%m-%d')"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", f"try_strptime({c}, '%m/%d/%y')"),
    ]
    parts = ", ".join(f"CASE WHEN regexp_full_match({c}, '{g}') THEN {e} END" for g, e in guards)
    return f"strftime(coalesce({parts}), '%Y-%m-%d')"


def _blank(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[\\s\\p{{Z}}]*') THEN NULL ELSE {c} END"


_RAW = ["voter_id", "last_name", "first_name", "registration_date", "county_fips", "precinct_id", "district_name",
        "zip_code", "registration_status", "date_of_birth", "party_affiliation"]

BI_ISO_DATES_SQL = f"""
WITH b AS (SELECT {', '.join(_blank(c) + ' AS ' + c for c in _RAW)} FROM raw_voter_rows)
SELECT * REPLACE ({_iso('registration_date')} AS registration_date, {_iso('date_of_birth')} AS date_of_birth) FROM b"""

BI_SPLIT_FIPS_SQL = f"""
WITH b AS (SELECT {', '.join(_blank(c) + ' AS ' + c for c in ['voter_id', 'county_fips', 'precinct_id', 'registration_date'])}
           FROM raw_voter_rows),
p AS (SELECT *, CASE WHEN length(trim(county_fips)) < 5 THEN lpad(trim(county_fips), 5, '0') ELSE trim(county_fips) END
      AS padded FROM b)
SELECT voter_id, substr(padded, 3) AS county_fips, substr(padded, 1, 2) AS state_fips, precinct_id, registration_date
FROM p"""
