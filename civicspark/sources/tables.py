"""Warehouse tables: one Parquet file or folder per table under a base folder.

Only the columns a job selects are read (Parquet column pruning), and filters written after
the read reach the scan as pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of the electoral warehouse.
WAREHOUSE_TABLES = [
    "districts", "precincts", "voters", "ballots", "election_results", "raw_voter_rows",
    "campaigns", "acs_responses", "precinct_shapes", "district_shapes", "draft_district_shapes",
    "precinct_stats", "plan_populations",
]


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``name.parquet`` if present, else ``name``."""
    p = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(p):
        return p
    return os.path.join(base, name)


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one warehouse table."""
    return spark.read.parquet(table_path(base, name))


class Warehouse:
    """Lazy access to the warehouse tables under one base folder: ``wh.voters``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.base, name)
