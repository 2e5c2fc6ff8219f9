"""Running tallies over fact tables read as streams of files.

Each job is a stateful streaming aggregation (no time window: late rows simply update
their key, however late they are loaded). Every micro-batch emits the keys it changed
(update mode) and a foreachBatch sink writes them as ``batch_id=<n>`` under the output
table, overwriting that folder if the batch is retried. The current table is the newest
row per key across batch folders. The checkpoint (offsets, commits and aggregation state)
lives under the session's shared checkpoint folder, so a stopped job restarts from its
last committed batch: rows are neither lost nor counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import table_path


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` under ``base`` as a file stream (a folder of files, or one file)."""
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_sink(table: str):
    """foreachBatch writer: the batch's updated rows under ``batch_id=<n>`` (idempotent)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def read_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current tally: the newest row per key across the committed batch folders."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "batch_id")


def run_tally(spark: SparkSession, stream: DataFrame, keys: list[str], aggs: list[Column], table: str,
              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the keyed running aggregation writing to ``table``; with ``available_now`` it
    processes what is there and stops."""
    tally = stream.groupBy(*keys).agg(*aggs)
    writer = (
        tally.writeStream.outputMode("update").foreachBatch(batch_sink(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


BALLOT_KEYS = ["precinct_id", "election_year", "election_type"]
RESULT_KEYS = ["precinct_id", "election_year", "election_type", "party"]


def ballot_counts(stream: DataFrame) -> list[Column]:
    """Non-null ballot ids, reloaded copies included."""
    return [F.count("ballot_id").alias("ballots")]


def result_totals(stream: DataFrame) -> list[Column]:
    """Summed votes (null if all null), report count and latest report time."""
    return [F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("reports"),
            F.max("reported_at").alias("last_reported_at")]


def ballots_cast_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Maintain ballot counts per precinct, year and type from the ``ballots`` files under
    ``source``; returns the current table."""
    s = read_stream(spark, source, "ballots", files_per_batch)
    run_tally(spark, s, BALLOT_KEYS, ballot_counts(s), table, checkpoint).awaitTermination()
    return read_table(spark, table, BALLOT_KEYS).select(*BALLOT_KEYS, "ballots")


def results_tally_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Maintain vote totals per precinct, election and party from the ``election_results``
    files under ``source``; returns the current table."""
    s = read_stream(spark, source, "election_results", files_per_batch)
    run_tally(spark, s, RESULT_KEYS, result_totals(s), table, checkpoint).awaitTermination()
    out = read_table(spark, table, RESULT_KEYS)
    return out.select(*RESULT_KEYS, "votes", "reports", F.col("last_reported_at").cast("timestamp_ntz"))


# What the maintained tables hold once every file has been read: the batch aggregates.
BALLOTS_CAST_STREAM_SQL = """
SELECT precinct_id, election_year, election_type, count(ballot_id) AS ballots
FROM ballots GROUP BY precinct_id, election_year, election_type"""

RESULTS_TALLY_STREAM_SQL = """
SELECT precinct_id, election_year, election_type, party, CAST(sum(votes) AS BIGINT) AS votes, count(*) AS reports,
       max(reported_at) AS last_reported_at
FROM election_results GROUP BY precinct_id, election_year, election_type, party"""
