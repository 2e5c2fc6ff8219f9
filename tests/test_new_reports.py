"""Certified results, duplicate groups, peer turnout and tract demographics on small made-up rows and the sample tables."""

from datetime import datetime

from pyspark.sql import functions as F

from civicspark.operators import charts as chart_ops
from civicspark.operators import linkage as linkage_ops
from civicspark.plans import charts, linkage


def test_duplicate_groups_keep_one_registration(spark):
    rows = [(1, "ACTIVE", "2010-01-01", 2, "INACTIVE", "2020-01-01"), (2, "INACTIVE", "2020-01-01", 3, "ACTIVE", "2015-01-01"),
            (8, "INACTIVE", None, 9, "INACTIVE", None)]
    review = spark.createDataFrame(rows, "voter_id_a long, status_a string, reg_date_a string, voter_id_b long, status_b string, "
                                         "reg_date_b string").withColumns({f"reg_date_{s}": F.col(f"reg_date_{s}").cast("date") for s in "ab"})
    got = sorted(tuple(r) for r in linkage_ops.duplicate_groups(review).collect())
    assert got == [(1, 1, 3, 3, False), (2, 1, 3, 3, False), (3, 1, 3, 3, True), (8, 8, 2, 8, True), (9, 8, 2, 8, False)]


def test_every_pair_lies_in_one_group(spark, sf001):
    group = {r.voter_id: r.group_id for r in linkage.duplicate_voter_groups(spark, sf001).collect()}
    pairs = linkage.duplicate_registrations(spark, sf001).collect()
    assert all(group[r.voter_id_a] == group[r.voter_id_b] for r in pairs)
    assert set(group) == {v for r in pairs for v in (r.voter_id_a, r.voter_id_b)}


def test_peers_are_districts_of_one_type(spark):
    trend = spark.createDataFrame([(1, "A", 2024, "GENERAL", 0.5), (2, "B", 2024, "GENERAL", 0.7), (3, "C", 2024, "GENERAL", 0.9),
                                   (1, "A", 2024, "PRIMARY", 0.1)],
                                  "district_id int, district_name string, election_year int, election_type string, turnout_rate double")
    districts = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y")], "district_id int, district_type string")
    got = {r.district_name: (round(r.mean_turnout, 9), r.sd_turnout) for r in chart_ops.turnout_vs_peers(trend, districts).collect()}
    assert got["A"][0] == got["B"][0] == 0.6 and got["C"] == (0.9, None)
    assert [r.district_name for r in chart_ops.turnout_vs_peers(trend, districts, ["B"]).collect()] == ["B"]
    assert chart_ops.turnout_band(trend, names=["A", "C"]).first().mean_turnout == 0.7


def test_chart_data_by_name(spark, sf001):
    assert charts.turnout_band(spark, sf001, []).count() == 0 < charts.turnout_band(spark, sf001).count()
