"""The tables behind the election charts: district vote share, turnout trend and band,
precinct flips and top swings, demographic quartiles with box-plot numbers, and cumulative
registrations.

Facts are aggregated before they are joined. Orders over all precincts (quartiles, order
statistics) use the distributed global row index instead of an unpartitioned window, and
scalar results (the latest year, per-quartile statistics) are tiny aggregates joined back
with an explicit broadcast of a frame whose row count is fixed by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from .ordering import ROW_INDEX, equal_count_bucket, global_row_index
from .validation import filter_universe

QUARTILE_LABELS = ["Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)"]
FLIP_PARTIES = ["DEM", "REP", "IND"]


def _party_sum(party: str) -> Column:
    return F.sum(F.when(F.col("party") == party, F.col("votes")))


def district_results(results: DataFrame, precincts: DataFrame, districts: DataFrame,
                     election_type: str = "GENERAL") -> DataFrame:
    """DEM, REP and all-party votes per district and year (precinct sums first)."""
    per_precinct = results.filter(F.col("election_type") == election_type).groupBy(
        "precinct_id", "election_year"
    ).agg(_party_sum("DEM").alias("dem"), _party_sum("REP").alias("rep"), F.sum("votes").alias("tot"))
    j = per_precinct.join(precincts.select("precinct_id", "district_id"), "precinct_id", "inner")
    g = j.groupBy("district_id", "election_year").agg(
        F.sum("dem").alias("dem_votes"), F.sum("rep").alias("rep_votes"), F.sum("tot").alias("total_votes")
    )
    return g.join(districts.select("district_id", "district_name"), "district_id", "inner")


def latest_cycle(df: DataFrame, year_col: str = "election_year") -> DataFrame:
    """Rows of the maximum year present (none when the input is empty)."""
    top = df.agg(F.max(year_col).alias("_max_year"))
    return df.join(F.broadcast(top), F.col(year_col) == F.col("_max_year"), "inner").drop("_max_year")


def vote_share(district: DataFrame) -> DataFrame:
    """Long DEM and REP shares of all votes, the winner, and each district's rank by DEM share."""
    total = F.col("total_votes")
    d = district.withColumns({
        "_dem": F.when(total != 0, F.col("dem_votes") / total),
        "_rep": F.when(total != 0, F.col("rep_votes") / total),
    })
    d = d.withColumn("winner", F.when(F.col("_dem") >= 0.5, F.lit("DEM")).otherwise(F.lit("REP")))
    w = Window.partitionBy("election_year").orderBy(F.col("_dem").asc_nulls_last(), F.col("district_name"))
    d = d.withColumn("share_rank", F.row_number().over(w))
    long = d.select(
        "district_id", "district_name", "election_year", "winner", "share_rank",
        F.explode(F.array(
            F.struct(F.lit("DEM").alias("party"), F.col("_dem").alias("pct")),
            F.struct(F.lit("REP").alias("party"), F.col("_rep").alias("pct")),
        )).alias("_s"),
    )
    return long.select("district_id", "district_name", "election_year", "winner", "_s.party", "_s.pct", "share_rank")


def district_turnout_trend(voters: DataFrame, ballots: DataFrame, districts: DataFrame) -> DataFrame:
    """Ballots of each district's voters over its active voters, per year and type (0-1)."""
    v = voters.join(districts.select("district_id", "district_name"), "district_id", "inner")
    reg = v.groupBy("district_id", "district_name").agg(
        F.count_if(F.col("registration_status") == "ACTIVE").alias("registered")
    )
    cast = ballots.select("voter_id", "ballot_id", "election_year", "election_type").join(
        v.select("voter_id", "district_id"), "voter_id", "inner"
    )
    counts = cast.groupBy("district_id", "election_year", "election_type").agg(
        F.count("ballot_id").alias("ballots")
    )
    j = counts.join(reg, "district_id", "inner")
    return j.select(
        "district_id", "district_name", "election_year", "election_type", "ballots", "registered",
        F.when(F.col("registered") != 0, F.col("ballots") / F.col("registered")).alias("turnout_rate"),
    )


def turnout_vs_peers(trend: DataFrame, districts: DataFrame, names: list[str] | None = None,
                     election_type: str = "GENERAL") -> DataFrame:
    """Each district's turnout rate beside the mean and spread of the districts of its own type and year.

    ``names`` limits both the rows and their peers to those districts.
    """
    rows = filter_universe(trend, types=[election_type]).join(districts.select("district_id", "district_type"), "district_id")
    if names is not None:
        rows = rows.filter(F.col("district_name").isin(names))
    peers = Window.partitionBy("election_year", "district_type")
    mean, spread = F.avg("turnout_rate").over(peers), F.stddev_samp("turnout_rate").over(peers)
    return rows.select(
        "district_id", "district_name", "district_type", "election_year", "turnout_rate", mean.alias("mean_turnout"),
        spread.alias("sd_turnout"), (mean - spread).alias("lower"), (mean + spread).alias("upper"),
    )


def turnout_band(trend: DataFrame, election_type: str = "GENERAL", names: list[str] | None = None) -> DataFrame:
    """Per year: mean district turnout, sample SD and the band one SD either side, over all districts or ``names``."""
    if names is not None:
        trend = trend.filter(F.col("district_name").isin(names))
    g = trend.filter(F.col("election_type") == election_type).groupBy("election_year").agg(
        F.avg("turnout_rate").alias("mean_turnout"),
        F.stddev_samp("turnout_rate").alias("sd_turnout"),
        F.count("turnout_rate").alias("districts"),
    )
    return g.select(
        "election_year", "mean_turnout", "sd_turnout",
        (F.col("mean_turnout") - F.col("sd_turnout")).alias("lower"),
        (F.col("mean_turnout") + F.col("sd_turnout")).alias("upper"),
        "districts",
    )


def precinct_flips(results: DataFrame, base: int = 2020, target: int = 2024,
                   election_type: str = "GENERAL") -> DataFrame:
    """Fractional DEM margins of two years, the shift and Flipped/Held DEM/REP."""
    g = results.filter(
        (F.col("election_type") == election_type) & F.col("election_year").isin(base, target)
    ).groupBy("precinct_id").agg(*[
        agg.alias(f"{name}_{y}")
        for y in (base, target)
        for name, agg in (
            ("dem", F.sum(F.when((F.col("election_year") == y) & (F.col("party") == "DEM"), F.col("votes")))),
            ("rep", F.sum(F.when((F.col("election_year") == y) & (F.col("party") == "REP"), F.col("votes")))),
            ("tot", F.sum(F.when(F.col("election_year") == y, F.col("votes")))),
            ("rows", F.count_if(F.col("election_year") == y)),
        )
    ])
    g = g.filter((F.col(f"rows_{base}") > 0) & (F.col(f"rows_{target}") > 0))

    def margin(y: int) -> Column:
        tot = F.col(f"tot_{y}")
        return F.when(tot != 0, (F.col(f"dem_{y}") - F.col(f"rep_{y}")) / tot)

    g = g.select("precinct_id", margin(base).alias(f"dem_margin_{base}"), margin(target).alias(f"dem_margin_{target}"))
    a, b = F.col(f"dem_margin_{base}"), F.col(f"dem_margin_{target}")
    status = (
        F.when((a < 0) & (b >= 0), F.lit("Flipped DEM"))
        .when((a >= 0) & (b < 0), F.lit("Flipped REP"))
        .when(b >= 0, F.lit("Held DEM"))
        .otherwise(F.lit("Held REP"))
    )
    return g.withColumn("margin_shift", b - a).withColumn("flip_status", status)


def top_swings(flips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest absolute shifts (ties to the smaller precinct id), ranked."""
    order = [F.abs(F.col("margin_shift")).desc(), F.col("precinct_id").asc()]
    top = flips.filter(F.col("margin_shift").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "precinct_id", "margin_shift",
                      "flip_status")


def stats_of_year(stats: DataFrame, year: int = 2024) -> DataFrame:
    """One precinct_stats row per precinct of ``year`` (copies collapse), NaN as null."""
    cols = [c for c, t in stats.dtypes if t == "double"]
    d = stats.filter(F.col("election_year") == year).dropDuplicates()
    return d.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("_total", F.lit(df.count()))


def assign_quartiles(df: DataFrame, col: str, key: str = "precinct_id", k: int = 4,
                     labels: list[str] | None = None) -> DataFrame:
    """Equal-count groups by ``col`` (ties by ``key``), larger groups first, as labels."""
    names = labels or QUARTILE_LABELS
    idx = _with_total(global_row_index(df, [F.col(col).asc(), F.col(key).asc()]))
    b = equal_count_bucket(F.col(ROW_INDEX), F.col("_total"), k)
    lab = F.element_at(F.array(*[F.lit(x) for x in names]), b)
    return idx.withColumn("quartile", lab).drop(ROW_INDEX, "_total")


def quartile_ranges(df: DataFrame, col: str) -> DataFrame:
    """Per quartile: lowest and highest value and the axis label '(lo%–hi%)' in whole percent."""
    r = df.groupBy("quartile").agg(F.min(col).alias("lo"), F.max(col).alias("hi"))

    def pct(c: str) -> Column:
        return F.bround(F.col(c) * 100, 0).cast("long").cast("string")

    label = F.concat(F.col("quartile"), F.lit("\n("), pct("lo"), F.lit("%–"), pct("hi"), F.lit("%)"))
    return r.withColumn("label", label)


def turnout_quartiles(stats: DataFrame, col: str = "pct_college_plus", year: int = 2024) -> DataFrame:
    """Precincts of ``year`` in quartiles of ``col`` with the group's range label and turnout."""
    d = stats_of_year(stats, year).filter(F.col(col).isNotNull() & F.col("turnout_rate").isNotNull())
    q = assign_quartiles(d.select("precinct_id", col, "turnout_rate"), col)
    ranges = quartile_ranges(q, col)
    return q.join(F.broadcast(ranges), "quartile").select("precinct_id", col, "turnout_rate", "quartile", "lo", "hi",
                                                          "label")


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Per group, quantiles by linear interpolation between order statistics at (n-1)p.

    Values are ranked with the global row index; only the two order statistics around each
    position are picked out, so no group is ever gathered into one task.
    """
    idx = global_row_index(df.select(group, value), [F.col(group).asc(), F.col(value).asc()])
    bounds = idx.groupBy(group).agg(F.min(ROW_INDEX).alias("_start"), F.count(F.lit(1)).alias("n"))
    targets = bounds.select(
        group, "n", "_start",
        F.explode(F.array(*[F.struct(F.lit(i).alias("_q"), F.lit(p).alias("_p")) for i, p in enumerate(probs)])).alias("_t"),
    ).select(group, "n", "_start", "_t._q", ((F.col("n") - 1) * F.col("_t._p")).alias("_h"))
    targets = targets.withColumn("_lo", F.floor("_h").cast("long")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("n") - 1)
    )
    picks = targets.select(group, "_q", "_h", "_lo", F.explode(F.array("_lo", "_hi")).alias("_pos"),
                           (F.col("_start")).alias("_start"), "n")
    picks = picks.withColumn(ROW_INDEX, F.col("_start") + F.col("_pos"))
    vals = picks.join(idx.select(ROW_INDEX, F.col(value).alias("_v")), ROW_INDEX, "inner")
    per = vals.groupBy(group, "n", "_q", "_h", "_lo").agg(
        F.max(F.when(F.col("_pos") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_pos") != F.col("_lo"), F.col("_v"))).alias("_vhi"),
    )
    frac = F.col("_h") - F.col("_lo")
    q = F.col("_vlo") + frac * (F.coalesce(F.col("_vhi"), F.col("_vlo")) - F.col("_vlo"))
    per = per.withColumn("_val", q)
    return per.groupBy(group, "n").pivot("_q", list(range(len(probs)))).agg(F.first("_val"))


def box_stats(df: DataFrame, group: str = "quartile", value: str = "turnout_rate") -> DataFrame:
    """Quartiles, mean, whiskers at the last values within 1.5 IQR and the outlier count."""
    q = exact_quantiles(df, group, value, [0.25, 0.5, 0.75]).select(
        group, "n", F.col("0").alias("q1"), F.col("1").alias("median"), F.col("2").alias("q3")
    )
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumns({"_lf": F.col("q1") - 1.5 * F.col("_iqr"), "_hf": F.col("q3") + 1.5 * F.col("_iqr")})
    v = F.col(value)
    j = df.select(group, value).join(F.broadcast(q), group)
    agg = j.groupBy(group, "n", "q1", "median", "q3").agg(
        F.avg(value).alias("mean"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_hf"))).alias("outliers"),
    )
    return agg.select(group, "n", "q1", "median", "q3", "mean", "whisker_low", "whisker_high", "outliers")


def approx_quantiles(df: DataFrame, group: str = "quartile", value: str = "turnout_rate",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from mergeable sketches (rank error at most n/accuracy)."""
    p = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), p.alias("_q"))
    return g.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


def registrations_by_party(voters: DataFrame, parties=FLIP_PARTIES) -> DataFrame:
    """New registrations per month and party; other parties and null pool into a null party."""
    v = voters.filter(F.col("registration_date").isNotNull())
    party = F.when(F.col("party_affiliation").isin(list(parties)), F.col("party_affiliation"))
    return v.groupBy(F.trunc("registration_date", "month").alias("month_year"), party.alias("party")).agg(
        F.count(F.lit(1)).alias("new_registrations")
    )


def cumulative_registrations(monthly: DataFrame, k: int = 3) -> DataFrame:
    """Running total per party and a trailing ``k``-row mean that is null until ``k`` rows exist."""
    w = Window.partitionBy("party").orderBy("month_year")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    frame = w.rowsBetween(-(k - 1), 0)
    n = F.col("new_registrations")
    return monthly.select(
        "month_year", "party", "new_registrations",
        F.sum(n).over(run).alias("cumulative"),
        F.when(F.count(n).over(frame) == k, F.avg(n).over(frame)).alias(f"rolling_{k}mo"),
    )
