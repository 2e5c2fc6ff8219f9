"""District turnout jobs over the warehouse (voters, districts, ballots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import electorate, registration, swing, turnout_scores
from ..operators import turnout as ops
from ..sources.tables import Warehouse


def registered_voters(spark: SparkSession, base: str) -> DataFrame:
    """Active registered voters per precinct and district."""
    wh = Warehouse(spark, base)
    return ops.registered_voters(wh.voters, wh.districts)


def ballots_cast(spark: SparkSession, base: str) -> DataFrame:
    """Ballots per precinct, year and type for 2020, 2022 and 2024."""
    return ops.ballots_cast(Warehouse(spark, base).ballots)


def precinct_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Ballots over active registrations per precinct, district, year and type."""
    wh = Warehouse(spark, base)
    return ops.precinct_turnout(ops.registered_voters(wh.voters, wh.districts), ops.ballots_cast(wh.ballots))


def district_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Summed ballots over summed registrations per district, year and type."""
    return ops.district_turnout(precinct_turnout(spark, base))


def prior_cycle_change(spark: SparkSession, base: str) -> DataFrame:
    """Each district's previous-cycle turnout of the same type and the change in points."""
    return ops.prior_cycle_change(district_turnout(spark, base)).select(
        "district_id", "election_year", "election_type", "district_turnout_pct", "prior_cycle_turnout_pct",
        "turnout_change_pts",
    )


def low_turnout_precincts(spark: SparkSession, base: str) -> DataFrame:
    """2024 precincts more than 10 points below their district, flagged against the rest."""
    return ops.low_turnout_precincts(precinct_turnout(spark, base))


def flagged_precinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Low-turnout precincts per district and type in 2024, zero where none."""
    rows = precinct_turnout(spark, base).filter(F.col("election_year") == 2024)
    return ops.count_flagged(rows).select("district_id", "election_type", "flagged_precincts")


def precinct_turnout_change(spark: SparkSession, base: str) -> DataFrame:
    """General-election turnout of 2020 and 2024 per precinct and district, and the change."""
    return ops.precinct_turnout_change(precinct_turnout(spark, base))


def party_registration_share(spark: SparkSession, base: str) -> DataFrame:
    """Active voters per district and party and the party's share of the district."""
    wh = Warehouse(spark, base)
    return registration.party_registration_share(wh.voters, wh.districts)


def ballots_outside_home_precinct(spark: SparkSession, base: str) -> DataFrame:
    """Ballots recorded in a precinct other than the voter's own, per district and election."""
    wh = Warehouse(spark, base)
    return registration.ballots_outside_home_precinct(wh.ballots, wh.voters, wh.districts)


def turnout_report(spark: SparkSession, base: str) -> DataFrame:
    """District turnout of 2024 with the prior-cycle change and the number of lagging precincts."""
    wh = Warehouse(spark, base)
    return ops.turnout_report(wh.voters, wh.districts, wh.ballots)


def voter_turnout_scores(spark: SparkSession, base: str, election_year: int = 2024) -> DataFrame:
    """Every active voter's chance to vote in the general election of a year, learnt from earlier ones."""
    wh = Warehouse(spark, base)
    return turnout_scores.voter_turnout_scores(wh.voters, wh.ballots, election_year)


def electorate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Registered and general-election voters of each district by party and age, with subtotals."""
    wh = Warehouse(spark, base)
    return electorate.electorate_profile(wh.voters, wh.ballots, wh.districts)


def group_vote_estimates(spark: SparkSession, base: str) -> DataFrame:
    """How ethnic groups voted, estimated from precinct results and demographics."""
    wh = Warehouse(spark, base)
    return electorate.group_vote_estimates(wh.precinct_stats, swing.certified_results(wh.election_results))


def outreach_voter_list(spark: SparkSession, base: str) -> DataFrame:
    """Contact list: active voters of low-turnout precincts who skipped the 2024 general election."""
    wh = Warehouse(spark, base)
    return ops.outreach_voters(wh.voters, wh.districts, wh.ballots)


def write_outreach_voter_list(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> str:
    """Write the contact list at ``out`` as Parquet, one folder per district."""
    rows = outreach_voter_list(spark, base)
    rows.repartition("district_id", "precinct_id").write.mode(mode).partitionBy("district_id").parquet(out)
    return out


ELECTORATE_PROFILE_SQL = """
WITH e AS (SELECT unnest([2020, 2022, 2024]) AS election_year),
v AS (
  SELECT e.election_year, district_id, party_affiliation AS party,
    CASE WHEN date_of_birth IS NULL OR date_of_birth = DATE '1900-01-01' THEN 'UNKNOWN'
         WHEN e.election_year - year(date_of_birth) < 30 THEN 'UNDER 30'
         WHEN e.election_year - year(date_of_birth) <= 65 THEN '30-65' ELSE 'OVER 65' END AS age_band,
    EXISTS (SELECT 1 FROM ballots b WHERE b.voter_id = voters.voter_id AND b.election_type = 'GENERAL'
            AND b.election_year = e.election_year) AS voted
  FROM voters, e WHERE registration_status = 'ACTIVE' AND district_id IN (SELECT district_id FROM districts)),
g AS (
  SELECT election_year, district_id,
    CASE grouping(party, age_band) WHEN 0 THEN 'PARTY AND AGE' WHEN 1 THEN 'PARTY' WHEN 2 THEN 'AGE' ELSE 'ALL' END AS breakdown,
    party, age_band, count(*) AS registered, count(*) FILTER (voted) AS voted
  FROM v GROUP BY GROUPING SETS ((election_year, district_id, party, age_band), (election_year, district_id, party),
                                 (election_year, district_id, age_band), (election_year, district_id)))
SELECT *, voted / nullif(max(voted) FILTER (breakdown = 'ALL') OVER (PARTITION BY election_year, district_id), 0) AS share_of_voted
FROM g"""
