"""Comparison of a new voter export with the standing voter table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, collapse_spaces, pad_code

COMPARED = ["county_fips", "first_name", "last_name", "precinct_id", "registration_date", "registration_status"]


def _comparable(voters: DataFrame) -> DataFrame:
    """One row per voter id: the compared fields in a form in which equal values are equal text.

    Where an id repeats, its latest registration counts.
    """
    def text(c: str) -> Column:
        return blank_to_null(F.lower(collapse_spaces(F.col(c).cast("string"))))

    forms = {c: text(c) for c in COMPARED}
    forms["county_fips"] = pad_code(forms["county_fips"], 5)
    forms["precinct_id"] = F.regexp_replace(forms["precinct_id"], "^0+(?=.)", "")
    rows = voters.filter(F.col("voter_id").isNotNull()).select(
        F.col("voter_id").cast("string").alias("voter_id"), *[form.alias(c) for c, form in forms.items()])
    # the date comes first, so the largest row is the latest; the fields then travel once, not again as their own order
    latest_first = ["registration_date", *[c for c in COMPARED if c != "registration_date"]]
    return rows.groupBy("voter_id").agg(F.max(F.struct(*latest_first)).alias("fields"))


def reconcile(export: DataFrame, standing: DataFrame) -> DataFrame:
    """Voters whose records differ: ``voter_id``, ``change`` and the names of the differing fields.

    ``change`` is ADDED (only in the export), MISSING (only in the standing table) or CHANGED. A value
    missing on one side is no difference.
    """
    new = _comparable(export).withColumnRenamed("fields", "new")
    old = _comparable(standing).withColumnRenamed("fields", "old")
    both = new.join(old, "voter_id", "full_outer")
    differing = F.filter(F.array(*[F.when(F.col(f"new.{c}") != F.col(f"old.{c}"), F.lit(c)) for c in COMPARED]),
                         lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "MISSING").when(
        F.size(differing) > 0, "CHANGED")
    return both.select("voter_id", change.alias("change"), differing.alias("changed_fields")).filter(
        F.col("change").isNotNull())
