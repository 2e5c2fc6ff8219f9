"""Population equality jobs over proposed plans (plan_populations)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import equality as ops
from ..sources.tables import Warehouse


def population_equality(spark: SparkSession, base: str) -> DataFrame:
    """Each plan district's deviation from the plan's ideal population and the 5% flag."""
    return ops.population_deviation(ops.parse_population(Warehouse(spark, base).plan_populations))


def population_flagged_districts(spark: SparkSession, base: str) -> DataFrame:
    """Districts more than 5% away from their plan's ideal population."""
    return population_equality(spark, base).filter(F.col("flagged"))


def population_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per plan: district count, ideal, largest and total deviation, and flagged count."""
    return ops.population_summary(population_equality(spark, base))


def write_equality_report(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the deviations, the flagged subset and the per-plan summary under ``out``."""
    dev = population_equality(spark, base)
    paths = {k: os.path.join(out, k) for k in ("deviations", "flagged", "summary")}
    dev.write.mode(mode).parquet(paths["deviations"])
    written = spark.read.parquet(paths["deviations"])
    written.filter(F.col("flagged")).write.mode(mode).parquet(paths["flagged"])
    ops.population_summary(written).write.mode(mode).parquet(paths["summary"])
    return paths


_DEV_CTE = """
WITH p AS (
  SELECT plan_id, district, CASE WHEN isnan(TRY_CAST(totpop AS DOUBLE)) THEN NULL ELSE TRY_CAST(totpop AS DOUBLE) END
         AS population
  FROM plan_populations
), k AS (
  SELECT *, avg(population) OVER (PARTITION BY plan_id) AS ideal FROM p WHERE population IS NOT NULL
), dev AS (
  SELECT plan_id, district, population, round_even(ideal, 2) AS ideal_population, population - ideal AS deviation,
         round_even((population - ideal) / ideal, 6) AS deviation_pct,
         abs(round_even((population - ideal) / ideal, 6)) AS abs_deviation_pct,
         abs(round_even((population - ideal) / ideal, 6)) > 0.05 AS flagged
  FROM k
)
"""

POPULATION_EQUALITY_SQL = _DEV_CTE + "SELECT * FROM dev"
POPULATION_SUMMARY_SQL = _DEV_CTE + """
SELECT plan_id, count(*) AS districts, any_value(ideal_population) AS ideal_population,
       max(abs_deviation_pct) AS max_abs_deviation_pct,
       max(abs_deviation_pct) + min(abs_deviation_pct) AS total_deviation,
       max(deviation_pct) - min(deviation_pct) AS overall_range,
       count(*) FILTER (WHERE flagged) AS flagged
FROM dev GROUP BY plan_id"""
POPULATION_FLAGGED_DISTRICTS_SQL = _DEV_CTE + "SELECT * FROM dev WHERE flagged"
