"""District population equality for proposed plans.

Each plan's ideal population is a grouped mean (combined map-side, so a plan with very many
districts never gathers in one task) joined back to the plan's rows; the per-plan table has
one row per plan and is broadcast or shuffle-joined by the optimizer's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null, round_even

THRESHOLD = 0.05


def parse_population(df: DataFrame, pop_col: str = "totpop") -> DataFrame:
    """Population parsed as a number as written (no comma removal); unparseable rows dropped."""
    pop = nan_to_null(F.col(pop_col).try_cast("double"))
    return df.withColumn("population", pop).filter(F.col("population").isNotNull())


def population_deviation(df: DataFrame, plan_col: str | None = "plan_id", id_col: str = "district",
                         threshold: float = THRESHOLD) -> DataFrame:
    """Deviation of each district from its plan's mean population, and the 5% flag.

    Without ``plan_col`` all rows form one plan and its mean is a single number. A plan without
    people has no ideal population, and its deviations are null."""
    if plan_col is None:
        mean = df.agg(F.avg("population")).first()[0] or None
        d = df.withColumn("_ideal", F.lit(mean).cast("double"))
    else:
        ideal = df.groupBy(plan_col).agg(F.avg("population").alias("_ideal"))
        d = df.join(ideal, plan_col)
    dev = F.col("population") - F.col("_ideal")
    pct = round_even(dev / F.col("_ideal"), 6)
    return d.select(
        *([plan_col] if plan_col else []), id_col, "population",
        round_even(F.col("_ideal"), 2).alias("ideal_population"),
        dev.alias("deviation"),
        pct.alias("deviation_pct"),
        F.abs(pct).alias("abs_deviation_pct"),
        (F.abs(pct) > threshold).alias("flagged"),
    )


def population_summary(dev: DataFrame, plan_col: str = "plan_id") -> DataFrame:
    """Per plan: districts, ideal, largest deviation, total deviation, signed range, flagged."""
    return dev.groupBy(plan_col).agg(
        F.count(F.lit(1)).alias("districts"),
        F.first("ideal_population").alias("ideal_population"),
        F.max("abs_deviation_pct").alias("max_abs_deviation_pct"),
        (F.max("abs_deviation_pct") + F.min("abs_deviation_pct")).alias("total_deviation"),
        (F.max("deviation_pct") - F.min("deviation_pct")).alias("overall_range"),
        F.count_if("flagged").alias("flagged"),
    )
