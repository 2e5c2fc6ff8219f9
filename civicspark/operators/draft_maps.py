"""Scores of a draft district map: people, past votes and compactness of every proposed district.

Each precinct goes to the draft district that shares most land with it. The two layers are cut into
grid tiles and meet there, so a district's outline is never copied to all its precincts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import boundary_length, is_empty, polygon_area
from ..session import checkpoint_root
from .equality import population_deviation
from .spatial import MIN_PIECE_SQM, overlay_areas


def assigned_precincts(shapes: DataFrame, drafts: DataFrame, min_sqm: float = MIN_PIECE_SQM) -> DataFrame:
    """``precinct_id, draft_id`` of every precinct that shares more than ``min_sqm`` with a draft district.

    Shapes of one precinct are added up; of equal shares the smallest draft_id wins.
    """
    shared = overlay_areas(shapes, drafts, "precinct_id", "draft_id").filter(F.col("intersection_sqm") > min_sqm)
    return shared.groupBy("precinct_id").agg(
        F.min_by("draft_id", F.struct(-F.col("intersection_sqm"), F.col("draft_id"))).alias("draft_id"))


def precinct_people(demographics: DataFrame, voters: DataFrame) -> DataFrame:
    """``precinct_id, people``: the county's population, divided among its precincts by their active voters.

    ``demographics`` holds precincts with their county's ``fips`` and ``total_population``. A precinct without
    active voters, or in a county without census data, has none.
    """
    active = voters.filter(F.col("registration_status") == "ACTIVE").groupBy("precinct_id").agg(F.count("*").alias("active"))
    known = demographics.select("precinct_id", "fips", "total_population").join(active, "precinct_id")
    county = F.sum("active").over(Window.partitionBy("fips"))
    return known.select("precinct_id", F.coalesce(F.col("total_population") * F.col("active") / county, F.lit(0.0)).alias("people"))


def draft_map_report(drafts: DataFrame, assigned: DataFrame, people: DataFrame, certified: DataFrame, year: int = 2024) -> DataFrame:
    """One row for each draft district with land: precincts, population, deviation from the ideal, votes, compactness.

    ``compactness`` is 1 for a circle and nears 0 for long or ragged outlines. All districts form one plan.
    """
    checkpoint_root(drafts.sparkSession)
    votes = certified.filter((F.col("election_type") == "GENERAL") & (F.col("election_year") == year)).groupBy("precinct_id").agg(
        *[F.sum(F.when(F.col("party") == party, F.col("votes"))).alias(name) for party, name in (("DEM", "dem_votes"), ("REP", "rep_votes"))])
    sums = assigned.join(people, "precinct_id", "left").join(votes, "precinct_id", "left").groupBy("draft_id").agg(
        F.count("*").alias("precincts"), F.sum("people").alias("population"), F.sum("dem_votes").alias("dem_votes"),
        F.sum("rep_votes").alias("rep_votes"))
    outline = F.col("geometry")
    land = drafts.filter(~is_empty(outline)).select("draft_id", "district", (
        4 * math.pi * polygon_area(outline) / F.nullif(boundary_length(outline) ** 2, F.lit(0.0))).alias("compactness"))
    scored = land.join(sums, "draft_id", "left").fillna(0, ["precincts", "population", "dem_votes", "rep_votes"]).checkpoint()
    balance = population_deviation(scored, None, "draft_id").select("draft_id", "ideal_population", "deviation_pct", "flagged")
    return scored.join(balance, "draft_id").select(
        "draft_id", "district", "precincts", "population", "ideal_population", "deviation_pct", "flagged", "dem_votes", "rep_votes",
        "compactness")
