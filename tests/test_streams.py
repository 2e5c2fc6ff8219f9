import os

from pyspark.sql import functions as F

from civicspark.plans import streams
from civicspark.session import fresh_dir
from civicspark.streaming import tallies
from oracle import assert_matches

BALLOTS_SQL = tallies.BALLOTS_CAST_STREAM_SQL
RESULTS_SQL = tallies.RESULTS_TALLY_STREAM_SQL


def test_stream_tallies_match_batch(spark, sf01):
    assert_matches(streams.ballots_cast_stream(spark, sf01), BALLOTS_SQL, sf01)
    assert_matches(streams.results_tally_stream(spark, sf01), RESULTS_SQL, sf01)


def test_restart_neither_loses_nor_repeats(spark, sf01):
    run = fresh_dir(spark, "restart-test")
    src = os.path.join(run, "src", "ballots")
    rows = spark.read.parquet(os.path.join(sf01, "ballots.parquet"))
    part = F.pmod(F.xxhash64("ballot_id", "voter_id", "recorded_at"), F.lit(4))
    for i in range(2):
        rows.filter(part == i).write.mode("overwrite").parquet(f"{src}/chunk={i}")
    table, ckpt = os.path.join(run, "table"), os.path.join(run, "ckpt")
    first = tallies.ballots_cast_stream(spark, os.path.join(run, "src"), table, ckpt, files_per_batch=1)
    assert first.count() > 0
    for i in range(2, 4):
        rows.filter(part == i).write.mode("overwrite").parquet(f"{src}/chunk={i}")
    again = tallies.ballots_cast_stream(spark, os.path.join(run, "src"), table, ckpt, files_per_batch=1)
    assert_matches(again, BALLOTS_SQL, sf01)
    # a rerun with nothing new changes nothing
    assert_matches(tallies.ballots_cast_stream(spark, os.path.join(run, "src"), table, ckpt), BALLOTS_SQL, sf01)
