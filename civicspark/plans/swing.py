"""Two-party margin and swing jobs over the warehouse (election_results, precincts, districts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import swing as ops
from ..sources.tables import Warehouse


def party_totals(spark: SparkSession, base: str) -> DataFrame:
    """GENERAL DEM and REP votes per precinct, year (2020, 2024) and party, with names."""
    wh = Warehouse(spark, base)
    return ops.party_totals(wh.election_results, wh.precincts, wh.districts)


def certified_results(spark: SparkSession, base: str) -> DataFrame:
    """Certified vote counts: the latest report of each precinct, election and party."""
    return ops.certified_results(Warehouse(spark, base).election_results)


def two_party_margin(spark: SparkSession, base: str) -> DataFrame:
    """DEM and REP side by side per precinct and year, with shares and the DEM margin."""
    wh = Warehouse(spark, base)
    return ops.margins_by_year(wh.election_results, wh.precincts, wh.districts)


def compare_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Every precinct with both 2020 and 2024 margins: shift, winners and swing category."""
    wh = Warehouse(spark, base)
    return ops.compare_cycles(wh.election_results, wh.precincts, wh.districts).select(
        "precinct_id", "margin_2020", "margin_2024", "margin_shift", "winner_2020", "winner_2024",
        "swing_category", "total_votes_2020", "total_votes_2024",
    )


def write_swing_report(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> str:
    """Write the swing report at ``out``, flipped precincts first and the largest shifts on top."""
    ops.order_swing_report(swing_report(spark, base)).write.mode(mode).parquet(out)
    return out


def swing_report(spark: SparkSession, base: str) -> DataFrame:
    """Precincts that flipped or moved at least 5 points toward the holder, 2020 to 2024."""
    wh = Warehouse(spark, base)
    return ops.swing_report(wh.election_results, wh.precincts, wh.districts)
