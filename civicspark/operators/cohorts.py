"""Registration cohorts: monthly sizes, retention, volume flags and participation.

Voters are aggregated to one row per month (and party) before any window runs, so the
month-ordered windows see a few hundred rows rather than the voter file. The cohort-to-ballot
join runs on voter_id; the distinct-voter count reuses that join's partitioning, since the
grouping keys contain voter_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio

SINCE = "2016-01-01"


def cohort_month(voters: DataFrame, since: str = SINCE) -> DataFrame:
    """Voters registered on or after ``since`` with their registration month (first day)."""
    return voters.filter(F.col("registration_date") >= F.lit(since).cast("date")).withColumn(
        "cohort_month", F.trunc("registration_date", "month")
    )


def cohort_sizes(voters: DataFrame, since: str = SINCE) -> DataFrame:
    """Registrations per month and party with active, inactive and cancelled counts."""
    s = F.col("registration_status")
    return (
        cohort_month(voters, since)
        .groupBy("cohort_month", "party_affiliation")
        .agg(
            F.count(F.lit(1)).alias("total_registered"),
            F.count_if(s == "ACTIVE").alias("active"),
            F.count_if(s == "INACTIVE").alias("inactive"),
            F.count_if(s == "CANCELLED").alias("cancelled"),
        )
    )


def cohort_retention(sizes: DataFrame) -> DataFrame:
    """All parties per month: registrations, still-active count and retention percentage."""
    g = sizes.groupBy("cohort_month").agg(
        *[F.sum(c).alias(c) for c in ("total_registered", "active", "inactive", "cancelled")]
    )
    return g.withColumn("retention_pct", exact_ratio(F.col("active"), F.col("total_registered")))


def registration_volume_flags(retention: DataFrame, spike: float = 1.5, drop: float = 0.5) -> DataFrame:
    """Trailing three-row mean (1 dp), month-over-month change and SPIKE/DROP/NORMAL.

    The input has one row per month, so the unpartitioned window is small. Its other columns are kept.
    """
    w = Window.orderBy("cohort_month")
    frame = w.rowsBetween(-2, 0)
    total = F.col("total_registered")
    prev = F.lag(total).over(w)
    rolling = exact_ratio(F.sum(total).over(frame), F.count(total).over(frame), digits=1, scale=1)
    out = retention.select(
        "*",
        rolling.alias("rolling_3mo_avg"),
        (total - prev).alias("mom_change"),
        exact_ratio(total - prev, prev).alias("mom_change_pct"),
    )
    r = F.col("rolling_3mo_avg").cast("decimal(20,1)")
    t = total.cast("decimal(20,1)")
    flag = (
        F.when(t > r * F.lit(spike).cast("decimal(4,2)"), F.lit("SPIKE"))
        .when(t < r * F.lit(drop).cast("decimal(4,2)"), F.lit("DROP"))
        .otherwise(F.lit("NORMAL"))
    )
    return out.withColumn("volume_flag", flag)


def _cohort_ballots(ballots: DataFrame, voters: DataFrame, years, since: str) -> DataFrame:
    b = ballots.filter(F.col("election_year").isin(list(years))).select("voter_id", "election_year", "election_type")
    v = cohort_month(voters, since).select("voter_id", "cohort_month")
    return b.join(v, "voter_id", "inner")


def cohort_voters(ballots: DataFrame, voters: DataFrame, years=(2018, 2020, 2022, 2024), since: str = SINCE) -> DataFrame:
    """Exact distinct voters of each cohort who voted, per election year and type."""
    j = _cohort_ballots(ballots, voters, years, since)
    return j.groupBy("cohort_month", "election_year", "election_type").agg(
        F.count_distinct("voter_id").alias("voters_voted")
    )


def cohort_voters_approx(ballots: DataFrame, voters: DataFrame, years=(2018, 2020, 2022, 2024), since: str = SINCE,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct voters per cohort, year and type.

    One pass with mergeable sketches: no per-voter shuffle for the distinct step.
    """
    j = _cohort_ballots(ballots, voters, years, since)
    return j.groupBy("cohort_month", "election_year", "election_type").agg(
        F.approx_count_distinct("voter_id", rsd).alias("voters_voted_approx")
    )


def cohort_participation(voted: DataFrame, retention: DataFrame) -> DataFrame:
    """Share of each cohort that voted per election year and type (x100, 2 dp)."""
    r = retention.select("cohort_month", "total_registered")
    return voted.join(r, "cohort_month", "inner").select(
        "cohort_month", "election_year", "election_type", "voters_voted", "total_registered",
        exact_ratio(F.col("voters_voted"), F.col("total_registered")).alias("participation_pct"),
    )


def cohort_turnout_wide(months: DataFrame, participation: DataFrame, years=(2020, 2022, 2024),
                        election_type: str = "GENERAL") -> DataFrame:
    """One row per month with one participation column per general-election year."""
    p = participation.filter(F.col("election_type") == election_type)
    wide = p.groupBy("cohort_month").agg(
        *[F.max(F.when(F.col("election_year") == y, F.col("participation_pct"))).alias(f"turnout_{y}_general")
          for y in years]
    )
    return months.select("cohort_month").join(wide, "cohort_month", "left")


def cohort_report(voters: DataFrame, ballots: DataFrame, since: str = SINCE, years=(2020, 2022, 2024)) -> DataFrame:
    """Monthly cohorts: volume, rolling mean, change, retention, flag and general turnout per year.

    Ballots are first reduced to one row per voter. Counting voters before months keeps repeated
    registrations of one id from counting as several persons, on the partitioning of the join.
    """
    general = ballots.filter((F.col("election_type") == "GENERAL") & F.col("election_year").isin(list(years)))
    voted = general.groupBy("voter_id").agg(*[F.max(F.col("election_year") == y).alias(f"voted_{y}") for y in years])
    each = cohort_month(voters, since).join(voted, "voter_id", "left").groupBy("voter_id", "cohort_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("registration_status") == "ACTIVE").alias("active"),
        *[F.max(f"voted_{y}").alias(f"voted_{y}") for y in years])
    months = each.groupBy("cohort_month").agg(
        F.sum("rows").alias("total_registered"), F.sum("active").alias("active"),
        *[F.count_if(f"voted_{y}").alias(f"voted_{y}") for y in years])
    total = F.col("total_registered")
    return registration_volume_flags(months).select(
        "cohort_month", total.alias("total_registrations"), "rolling_3mo_avg", "mom_change", "mom_change_pct",
        exact_ratio(F.col("active"), total).alias("retention_pct"), "volume_flag",
        *[exact_ratio(F.when(F.col(f"voted_{y}") > 0, F.col(f"voted_{y}")), total).alias(f"turnout_{y}_general") for y in years],
    )
