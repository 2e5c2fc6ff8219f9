"""Electorate, group vote, turnout chance and subscriber jobs."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.operators import  turnout_scores
from civicspark.plans import turnout


def test_turnout_chances_hold_in_the_next_election(spark, data_root):
    base = f"{data_root}/sf0.1"
    came = spark.read.parquet(f"{base}/ballots.parquet").filter("election_year = 2024 AND election_type = 'GENERAL'").select("voter_id").distinct()
    rows = turnout.voter_turnout_scores(spark, base).join(came.withColumn("came", F.lit(1)), "voter_id", "left").fillna(0).toPandas()
    rows = rows.sort_values("probability", kind="stable")
    for group in np.array_split(rows, 10):
        assert abs(group["probability"].mean() - group["came"].mean()) < 0.06
    rank = rows["probability"].rank()
    yes, no = rows["came"].sum(), len(rows) - rows["came"].sum()
    assert (rank[rows["came"] == 1].sum() - yes * (yes + 1) / 2) / (yes * no) > 0.58


def test_later_ballots_change_no_chance(spark, sf01):
    voters, ballots = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("voters", "ballots"))
    with_all, before = (sorted(map(tuple, turnout_scores.voter_turnout_scores(voters, b, 2024).collect())) for b in (ballots, ballots.filter("election_year < 2024")))
    assert with_all == before and len(with_all) == len({v for v, _ in with_all})
    assert {r.probability for r in turnout_scores.voter_turnout_scores(voters, ballots.limit(0)).collect()} == {0.5}
