"""Duplicate-registration jobs over the voters table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import linkage as ops
from ..operators import name_variants
from ..sources.tables import Warehouse


def match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Normalised matching keys of active and inactive voters."""
    return ops.match_keys(Warehouse(spark, base).voters)


def exact_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Cross-county pairs with equal last name and birth date."""
    return ops.exact_pairs(match_keys(spark, base))


def transposed_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Cross-county pairs equal after swapping day and month of b's birth date."""
    return ops.transposed_pairs(match_keys(spark, base))


def fuzzy_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Exact-key pairs with different but trigram-similar first names."""
    return ops.fuzzy_pairs(match_keys(spark, base))


def duplicate_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Review list of possible double registrations."""
    return ops.duplicate_registrations(Warehouse(spark, base).voters)


def duplicate_voter_groups(spark: SparkSession, base: str) -> DataFrame:
    """Possible duplicate registrations resolved into persons, with the one registration to keep."""
    return ops.duplicate_groups(duplicate_registrations(spark, base))


def nickname_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Possible duplicates under a nickname, with the name variants learnt from the voter file."""
    return name_variants.nickname_pairs(match_keys(spark, base))


def misspelt_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Possible duplicates whose last names are one typing error apart."""
    return name_variants.misspelt_pairs(match_keys(spark, base))


def duplicate_pairs_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Possible duplicates per county pair and match type."""
    return ops.pairs_by_county(duplicate_registrations(spark, base))


def duplicate_block_sizes(spark: SparkSession, base: str) -> DataFrame:
    """The twenty largest blocks of the duplicate search (placeholder dates show up here)."""
    return ops.largest_blocks(match_keys(spark, base))


def write_review_list(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> str:
    """Write the review list as a Parquet table at ``out``; the voters table is left untouched."""
    duplicate_registrations(spark, base).write.mode(mode).parquet(out)
    return out


_VOTER_KEYS = """
  SELECT voter_id, county_fips, date_of_birth AS dob, upper(trim(first_name, ' ')) AS first, upper(trim(last_name, ' ')) AS last
  FROM voters WHERE registration_status IN ('ACTIVE', 'INACTIVE')"""

NICKNAME_REGISTRATIONS_SQL = f"""
WITH v AS ({_VOTER_KEYS}),
pairs AS (
  SELECT a.voter_id AS voter_id_a, b.voter_id AS voter_id_b, a.last AS last_name, a.dob, a.first AS first_name_a, b.first AS first_name_b
  FROM v a JOIN v b ON a.last = b.last AND a.dob = b.dob AND a.voter_id < b.voter_id AND a.county_fips <> b.county_fips
  WHERE a.dob <> DATE '1900-01-01' AND a.first <> b.first),
names AS (SELECT first, count(*) / (SELECT count(*) FROM v) AS p FROM v GROUP BY first),
met AS (SELECT least(first_name_a, first_name_b) AS f, greatest(first_name_a, first_name_b) AS g, count(*) AS shared FROM pairs GROUP BY ALL),
chance AS (
  SELECT f, g, shared, (SELECT count(*) FROM pairs) * 2 * x.p * y.p / (1 - (SELECT sum(p * p) FROM names)) AS expected
  FROM met JOIN names x ON x.first = f JOIN names y ON y.first = g)
SELECT pairs.*, shared, expected
FROM pairs JOIN chance ON f = least(first_name_a, first_name_b) AND g = greatest(first_name_a, first_name_b)
WHERE shared >= 3 AND shared > expected + 7 * sqrt(expected)"""
