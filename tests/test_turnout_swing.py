import pytest

from civicspark.plans import swing, turnout

@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Made-up tables: district 7 holds precincts 1 (ten voters) and 2 (five voters); one voter is not active."""
    base = str(tmp_path_factory.mktemp("turnout"))

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    table("districts", [(7, "House District 7", "STATE_HOUSE"), (8, "House District 8", "STATE_HOUSE")],
          "district_id int, district_name string, district_type string")
    table("precincts", [(1, "P1", 7, "01001"), (2, "P2", 7, "01001"), (3, "P3", 8, "01001")],
          "precinct_id long, precinct_name string, district_id int, county_fips string")
    voters = [(i, 1 if i <= 10 else 2, 7, "ACTIVE", "DEM" if i % 5 else "REP") for i in range(1, 16)] + [(16, 2, 7, "Active", "DEM")]
    table("voters", voters, "voter_id long, precinct_id long, district_id int, registration_status string, party_affiliation string")
    ballots = [(i, i, 1 if i <= 10 else 2, y, "GENERAL") for y, last in ((2020, 6), (2024, 11)) for i in range(1, last + 1)]
    table("ballots", ballots + [(None, 12, 2, 2024, "GENERAL")],
          "ballot_id long, voter_id long, precinct_id long, election_year int, election_type string")
    votes = {(1, 2020): (40, 60), (1, 2024): (55, 45), (2, 2020): (60, 40), (2, 2024): (66, 34), (3, 2020): (50, 50), (3, 2024): (52, 48)}
    table("election_results", [(p, y, "GENERAL", party, n) for (p, y), both in votes.items() for party, n in zip(("DEM", "REP"), both)],
          "precinct_id long, election_year int, election_type string, party string, votes long")
    return base


def test_turnout_report_worked_by_hand(spark, worked):
    row = turnout.turnout_report(spark, worked).first().asDict()
    # 2024: 11 ballots of 15 voters, 10 of 10 in precinct 1 and 1 of 5 in precinct 2; 2020: 6 of the 10 in precinct 1
    assert (row["total_registered"], row["total_ballots"], row["district_turnout_pct"]) == (15, 11, 73.33)
    assert (row["prior_cycle_turnout_pct"], row["flagged_precincts"]) == (60.0, 1)
    assert round(row["turnout_change_pts"], 2) == 13.33


def test_turnout_parts_worked_by_hand(spark, worked):
    rates = {(r.precinct_id, r.election_year): r.asDict() for r in turnout.precinct_turnout(spark, worked).collect()}
    assert set(rates) == {(1, 2020), (1, 2024), (2, 2024)}
    assert [r.precinct_id for r in turnout.low_turnout_precincts(spark, worked).filter("precinct_id = 2").collect()] == [2]
    assert turnout.flagged_precinct_counts(spark, worked).first().flagged_precincts == 1
    assert sorted(tuple(r)[-1] for r in turnout.registered_voters(spark, worked).collect()) == [5, 10]
    assert sorted(tuple(r)[-1] for r in turnout.ballots_cast(spark, worked).collect()) == [1, 6, 10]
    assert turnout.district_turnout(spark, worked).count() == turnout.prior_cycle_change(spark, worked).count() == 2
    assert turnout.precinct_turnout_change(spark, worked).count() >= 1
    assert turnout.party_registration_share(spark, worked).count() == 2
    assert turnout.ballots_outside_home_precinct(spark, worked).count() == 2


def test_swing_report_worked_by_hand(spark, worked):
    got = {r.precinct_id: (r.swing_category, r.margin_2020, r.margin_2024, r.margin_shift) for r in swing.swing_report(spark, worked).collect()}
    assert got == {1: ("FLIPPED DEM", -20.0, 10.0, 30.0), 2: ("MORE DEM", 20.0, 32.0, 12.0)}
    every = {r.precinct_id: r.swing_category for r in swing.compare_cycles(spark, worked).collect()}
    assert every == {1: "FLIPPED DEM", 2: "MORE DEM", 3: "STABLE"}
    assert swing.party_totals(spark, worked).count() == 12 and swing.two_party_margin(spark, worked).count() == 6


def test_order_report(spark):
    from civicspark.operators.validation import order_report

    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id int, v int")
    assert [r["id"] for r in order_report(df, ["-v", "id"]).collect()] == [3, 2, 1]
