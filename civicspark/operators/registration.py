"""Registration make-up and vote-history quality measures per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_ratio


def party_registration_share(voters: DataFrame, districts: DataFrame, status: str = "ACTIVE") -> DataFrame:
    """Active voters per district and party (null party kept as its own group), with the
    party's share of the district's active voters (x100, 2 dp). Counts per district and
    party come from one aggregation; the district totals from a window over that small
    result, partitioned by district."""
    counts = voters.filter(F.col("registration_status") == status).groupBy("district_id", "party_affiliation").agg(
        F.count(F.lit(1)).alias("voters")
    )
    total = F.sum("voters").over(Window.partitionBy("district_id"))
    j = counts.withColumn("district_voters", total).join(
        districts.select("district_id", "district_name", "district_type"), "district_id", "inner"
    )
    return j.select(
        "district_id", "district_name", "district_type", "party_affiliation", "voters", "district_voters",
        exact_ratio(F.col("voters"), F.col("district_voters")).alias("share_pct"),
    )


def ballots_outside_home_precinct(ballots: DataFrame, voters: DataFrame, districts: DataFrame) -> DataFrame:
    """Per home district, election year and type: ballots whose recorded precinct differs
    from the voter's registered precinct, and their share (x100, 2 dp). Ballots without a
    recorded precinct are counted apart. Ballots join voters on voter_id (both large tables,
    one shuffle each), then one aggregation."""
    v = voters.select("voter_id", F.col("precinct_id").alias("_home"), "district_id")
    j = ballots.select("voter_id", "precinct_id", "election_year", "election_type").join(v, "voter_id", "inner")
    g = j.groupBy("district_id", "election_year", "election_type").agg(
        F.count(F.lit(1)).alias("ballots"),
        F.count_if(F.col("precinct_id").isNotNull() & (F.col("precinct_id") != F.col("_home"))).alias("elsewhere"),
        F.count_if(F.col("precinct_id").isNull()).alias("no_precinct"),
    )
    g = g.join(districts.select("district_id", "district_name"), "district_id", "inner")
    return g.select(
        "district_id", "district_name", "election_year", "election_type", "ballots", "elsewhere", "no_precinct",
        exact_ratio(F.col("elsewhere"), F.col("ballots")).alias("elsewhere_pct"),
    )
