"""Registration cohort jobs over the warehouse (voters, ballots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cohorts as ops
from ..sources.tables import Warehouse


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Registrations per month and party since 2016 with status counts."""
    return ops.cohort_sizes(Warehouse(spark, base).voters)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Registrations, active count and retention per month."""
    return ops.cohort_retention(cohort_sizes(spark, base))


def registration_volume_flags(spark: SparkSession, base: str) -> DataFrame:
    """Monthly volume, trailing mean, change and SPIKE/DROP/NORMAL flag."""
    return ops.registration_volume_flags(cohort_retention(spark, base).select("cohort_month", "total_registered"))


def cohort_voters(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct voters per cohort, election year and type."""
    wh = Warehouse(spark, base)
    return ops.cohort_voters(wh.ballots, wh.voters)


def cohort_voters_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct voters per cohort, election year and type."""
    wh = Warehouse(spark, base)
    return ops.cohort_voters_approx(wh.ballots, wh.voters)


def cohort_participation(spark: SparkSession, base: str) -> DataFrame:
    """Share of each cohort that voted per election year and type."""
    return ops.cohort_participation(cohort_voters(spark, base), cohort_retention(spark, base))


def cohort_turnout_wide(spark: SparkSession, base: str) -> DataFrame:
    """General-election participation of 2020, 2022 and 2024 as columns per month."""
    return ops.cohort_turnout_wide(registration_volume_flags(spark, base), cohort_participation(spark, base))


def cohort_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly cohort report."""
    wh = Warehouse(spark, base)
    return ops.cohort_report(wh.voters, wh.ballots)
