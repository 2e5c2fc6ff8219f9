"""Streaming tally jobs over the warehouse folder, with output and checkpoint under the
session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir
from ..streaming import tallies


def ballots_cast_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ballot counts per precinct, year and type maintained over ballots read as a stream."""
    run = fresh_dir(spark, "ballots_cast_stream")
    return tallies.ballots_cast_stream(spark, base, f"{run}/table", f"{run}/checkpoint")


def results_tally_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running vote totals per precinct, election and party over results read as a stream."""
    run = fresh_dir(spark, "results_tally_stream")
    return tallies.results_tally_stream(spark, base, f"{run}/table", f"{run}/checkpoint")
