import pytest
from pyspark.sql import functions as F

from civicspark.plans import cohorts

@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Made-up voters: four registered in January 2020, one in March 2020, and one too early to count."""
    base = str(tmp_path_factory.mktemp("cohorts"))
    voters = [(1, "2020-01-05", "ACTIVE", "DEM"), (2, "2020-01-09", "ACTIVE", "DEM"), (3, "2020-01-31", "CANCELLED", "REP"),
              (4, "2020-01-31", "INACTIVE", None), (5, "2020-03-01", "ACTIVE", "REP"), (6, "2015-12-31", "ACTIVE", "REP"), (7, None, "ACTIVE", "REP")]
    spark.createDataFrame(voters, "voter_id long, registration_date string, registration_status string, party_affiliation string").withColumn(
        "registration_date", F.col("registration_date").cast("date")).write.parquet(f"{base}/voters.parquet")
    ballots = [(1, 1, 2020, "GENERAL"), (1, 1, 2020, "GENERAL"), (2, 2, 2020, "GENERAL"), (3, 3, 2020, "PRIMARY"), (4, 5, 2024, "GENERAL")]
    spark.createDataFrame(ballots, "ballot_id long, voter_id long, election_year int, election_type string").write.parquet(f"{base}/ballots.parquet")
    return base


def test_report_worked_by_hand(spark, worked):
    first, second = (r.asDict() for r in cohorts.cohort_report(spark, worked).orderBy("cohort_month").collect())
    assert (first["total_registrations"], first["rolling_3mo_avg"], first["mom_change"], first["retention_pct"]) == (4, 4.0, None, 50.0)
    assert (first["volume_flag"], first["turnout_2020_general"], first["turnout_2024_general"]) == ("NORMAL", 50.0, None)
    assert (second["total_registrations"], second["rolling_3mo_avg"], second["mom_change"], second["mom_change_pct"]) == (1, 2.5, -3, -75.0)
    assert (second["volume_flag"], second["turnout_2020_general"], second["turnout_2024_general"]) == ("DROP", None, 100.0)


def test_parts_worked_by_hand(spark, worked):
    assert cohorts.cohort_sizes(spark, worked).groupBy().sum("total_registered").first()[0] == 5
    assert sorted(r.retention_pct for r in cohorts.cohort_retention(spark, worked).collect()) == [50.0, 100.0]
    assert sorted(r.volume_flag for r in cohorts.registration_volume_flags(spark, worked).collect()) == ["DROP", "NORMAL"]
    voted = {tuple(r)[1:3]: tuple(r)[3] for r in cohorts.cohort_voters(spark, worked).collect()}
    assert voted == {(2020, "GENERAL"): 2, (2020, "PRIMARY"): 1, (2024, "GENERAL"): 1}
    assert cohorts.cohort_participation(spark, worked).count() == 3
    assert cohorts.cohort_turnout_wide(spark, worked).count() == 2


def test_approx_within_bounds(spark, sf01):
    approx = {tuple(r[:3]): r[3] for r in cohorts.cohort_voters_approx(spark, sf01).collect()}
    exact = {tuple(r[:3]): r[3] for r in cohorts.cohort_voters(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        tol = 2 if n <= 100 else 0.05 * n
        assert abs(approx[k] - n) <= tol, (k, n, approx[k])
