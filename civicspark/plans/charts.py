"""Chart-data jobs over the warehouse: vote share, turnout trend and band, flips, swings,
quartiles and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import charts as ops
from ..sources.tables import Warehouse


def _district_results(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return ops.district_results(wh.election_results, wh.precincts, wh.districts)


def latest_cycle_results(spark: SparkSession, base: str) -> DataFrame:
    """District result rows of the most recent election year."""
    return ops.latest_cycle(_district_results(spark, base)).select(
        "district_id", "district_name", "election_year", "dem_votes", "rep_votes", "total_votes"
    )


def district_vote_share(spark: SparkSession, base: str) -> DataFrame:
    """Latest-year DEM and REP shares per district, the winner and the rank by DEM share."""
    return ops.vote_share(ops.latest_cycle(_district_results(spark, base)))


def district_turnout_trend(spark: SparkSession, base: str) -> DataFrame:
    """District turnout rate per election year and type (0-1)."""
    wh = Warehouse(spark, base)
    return ops.district_turnout_trend(wh.voters, wh.ballots, wh.districts)


def turnout_band(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Per general-election year: mean turnout of all districts, or of those in ``names``, and one SD either side."""
    return ops.turnout_band(district_turnout_trend(spark, base), names=names)


def district_turnout_vs_peers(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Each district's general-election turnout beside the districts of its own type."""
    return ops.turnout_vs_peers(district_turnout_trend(spark, base), Warehouse(spark, base).districts, names)


def precinct_flips(spark: SparkSession, base: str) -> DataFrame:
    """2020 and 2024 fractional DEM margins, the shift and the flip status."""
    return ops.precinct_flips(Warehouse(spark, base).election_results)


def top_swings(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest absolute margin shifts."""
    return ops.top_swings(precinct_flips(spark, base))


def turnout_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Precincts in college-share quartiles with range labels and 2024 turnout."""
    return ops.turnout_quartiles(Warehouse(spark, base).precinct_stats)


def quartile_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of 2024 turnout per college-share quartile."""
    return ops.box_stats(turnout_quartiles(spark, base))


def turnout_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate turnout quartiles per college-share quartile."""
    return ops.approx_quantiles(turnout_quartiles(spark, base))


def cumulative_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Running registrations per party by month with a full three-month trailing mean."""
    return ops.cumulative_registrations(ops.registrations_by_party(Warehouse(spark, base).voters))


def precinct_margin_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Precinct margin shift beside its 2024 turnout and college share, with names."""
    wh = Warehouse(spark, base)
    flips = precinct_flips(spark, base)
    stats = ops.stats_of_year(wh.precinct_stats).select(
        "precinct_id", F.col("turnout_rate").alias("turnout_rate_2024"), "pct_college_plus"
    )
    names = wh.precincts.select("precinct_id", "district_id", F.col("county_fips").alias("county")).join(
        wh.districts.select("district_id", "district_name"), "district_id", "left"
    )
    return flips.join(stats, "precinct_id", "left").join(names, "precinct_id", "left").select(
        "precinct_id", "district_name", "county", "dem_margin_2020", "dem_margin_2024", "margin_shift",
        "turnout_rate_2024", "pct_college_plus",
    )


_DISTRICT_RESULTS = """
WITH pr AS (
  SELECT precinct_id, election_year,
         sum(votes) FILTER (WHERE party = 'DEM') AS dem, sum(votes) FILTER (WHERE party = 'REP') AS rep,
         sum(votes) AS tot
  FROM election_results WHERE election_type = 'GENERAL' GROUP BY precinct_id, election_year
), dr AS (
  SELECT p.district_id, d.district_name, pr.election_year, CAST(sum(dem) AS BIGINT) AS dem_votes,
         CAST(sum(rep) AS BIGINT) AS rep_votes, CAST(sum(tot) AS BIGINT) AS total_votes
  FROM pr JOIN precincts p ON pr.precinct_id = p.precinct_id JOIN districts d ON p.district_id = d.district_id
  GROUP BY p.district_id, d.district_name, pr.election_year
), latest AS (SELECT * FROM dr WHERE election_year = (SELECT max(election_year) FROM dr))
"""

LATEST_CYCLE_RESULTS_SQL = _DISTRICT_RESULTS + """
SELECT district_id, district_name, election_year, dem_votes, rep_votes, total_votes FROM latest"""

DISTRICT_VOTE_SHARE_SQL = _DISTRICT_RESULTS + """
, s AS (
  SELECT *, CASE WHEN total_votes <> 0 THEN dem_votes / total_votes END AS dem_share,
            CASE WHEN total_votes <> 0 THEN rep_votes / total_votes END AS rep_share
  FROM latest
), r AS (
  SELECT *, CASE WHEN dem_share >= 0.5 THEN 'DEM' ELSE 'REP' END AS winner,
         CAST(row_number() OVER (ORDER BY dem_share ASC NULLS LAST, district_name) AS INTEGER) AS share_rank
  FROM s
)
SELECT district_id, district_name, election_year, winner, 'DEM' AS party, dem_share AS pct, share_rank FROM r
UNION ALL
SELECT district_id, district_name, election_year, winner, 'REP', rep_share, share_rank FROM r"""

_TREND = """
WITH v AS (
  SELECT v.voter_id, v.district_id, d.district_name, v.registration_status
  FROM voters v JOIN districts d ON v.district_id = d.district_id
), reg AS (
  SELECT district_id, district_name, count(*) FILTER (WHERE registration_status = 'ACTIVE') AS registered
  FROM v GROUP BY district_id, district_name
), c AS (
  SELECT v.district_id, b.election_year, b.election_type, count(b.ballot_id) AS ballots
  FROM ballots b JOIN v ON b.voter_id = v.voter_id GROUP BY v.district_id, b.election_year, b.election_type
), trend AS (
  SELECT c.district_id, reg.district_name, c.election_year, c.election_type, c.ballots, reg.registered,
         CASE WHEN reg.registered <> 0 THEN c.ballots / reg.registered END AS turnout_rate
  FROM c JOIN reg ON c.district_id = reg.district_id
)
"""

DISTRICT_TURNOUT_TREND_SQL = _TREND + "SELECT * FROM trend"
TURNOUT_BAND_SQL = _TREND + """
SELECT election_year, avg(turnout_rate) AS mean_turnout, stddev_samp(turnout_rate) AS sd_turnout,
       avg(turnout_rate) - stddev_samp(turnout_rate) AS lower, avg(turnout_rate) + stddev_samp(turnout_rate) AS upper,
       count(turnout_rate) AS districts
FROM trend WHERE election_type = 'GENERAL' GROUP BY election_year"""

_FLIPS = """
WITH y AS (
  SELECT precinct_id, election_year, sum(votes) FILTER (WHERE party = 'DEM') AS dem,
         sum(votes) FILTER (WHERE party = 'REP') AS rep, sum(votes) AS tot
  FROM election_results WHERE election_type = 'GENERAL' AND election_year IN (2020, 2024)
  GROUP BY precinct_id, election_year
), m AS (
  SELECT precinct_id, election_year, CASE WHEN tot <> 0 THEN (dem - rep) / tot END AS margin FROM y
), f AS (
  SELECT a.precinct_id, a.margin AS dem_margin_2020, b.margin AS dem_margin_2024, b.margin - a.margin AS margin_shift,
         CASE WHEN a.margin < 0 AND b.margin >= 0 THEN 'Flipped DEM'
              WHEN a.margin >= 0 AND b.margin < 0 THEN 'Flipped REP'
              WHEN b.margin >= 0 THEN 'Held DEM' ELSE 'Held REP' END AS flip_status
  FROM m a JOIN m b ON a.precinct_id = b.precinct_id AND a.election_year = 2020 AND b.election_year = 2024
)
"""

PRECINCT_FLIPS_SQL = _FLIPS + "SELECT * FROM f"
TOP_SWINGS_SQL = _FLIPS + """
SELECT CAST(row_number() OVER (ORDER BY abs(margin_shift) DESC, precinct_id) AS INTEGER) AS rank, precinct_id,
       margin_shift, flip_status
FROM f WHERE margin_shift IS NOT NULL ORDER BY abs(margin_shift) DESC, precinct_id LIMIT 10"""

_QUARTILES = """
WITH s AS (
  SELECT DISTINCT precinct_id,
         CASE WHEN isnan(pct_college_plus) THEN NULL ELSE pct_college_plus END AS pct_college_plus,
         CASE WHEN isnan(turnout_rate) THEN NULL ELSE turnout_rate END AS turnout_rate
  FROM (SELECT DISTINCT * FROM precinct_stats WHERE election_year = 2024)
), k AS (
  SELECT * FROM s WHERE pct_college_plus IS NOT NULL AND turnout_rate IS NOT NULL
), q AS (
  SELECT *, ['Q1 (Lowest)', 'Q2', 'Q3', 'Q4 (Highest)'][ntile(4) OVER (ORDER BY pct_college_plus, precinct_id)] AS quartile
  FROM k
), rg AS (
  SELECT quartile, min(pct_college_plus) AS lo, max(pct_college_plus) AS hi FROM q GROUP BY quartile
), tq AS (
  SELECT q.precinct_id, q.pct_college_plus, q.turnout_rate, q.quartile, rg.lo, rg.hi,
         q.quartile || chr(10) || '(' || CAST(round_even(rg.lo * 100, 0) AS BIGINT) || '%–'
           || CAST(round_even(rg.hi * 100, 0) AS BIGINT) || '%)' AS label
  FROM q JOIN rg ON q.quartile = rg.quartile
)
"""

TURNOUT_QUARTILES_SQL = _QUARTILES + "SELECT * FROM tq"
QUARTILE_BOX_STATS_SQL = _QUARTILES + """
, st AS (
  SELECT quartile, count(*) AS n, quantile_cont(turnout_rate, 0.25) AS q1, quantile_cont(turnout_rate, 0.5) AS median,
         quantile_cont(turnout_rate, 0.75) AS q3, avg(turnout_rate) AS mean
  FROM tq GROUP BY quartile
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM st)
SELECT f.quartile, f.n, f.q1, f.median, f.q3, f.mean,
       min(t.turnout_rate) FILTER (WHERE t.turnout_rate >= f.lf) AS whisker_low,
       max(t.turnout_rate) FILTER (WHERE t.turnout_rate <= f.hf) AS whisker_high,
       count(*) FILTER (WHERE t.turnout_rate < f.lf OR t.turnout_rate > f.hf) AS outliers
FROM f JOIN tq t ON f.quartile = t.quartile
GROUP BY f.quartile, f.n, f.q1, f.median, f.q3, f.mean"""

CUMULATIVE_REGISTRATIONS_SQL = """
WITH m AS (
  SELECT date_trunc('month', registration_date)::DATE AS month_year,
         CASE WHEN party_affiliation IN ('DEM', 'REP', 'IND') THEN party_affiliation END AS party,
         count(*) AS new_registrations
  FROM voters WHERE registration_date IS NOT NULL GROUP BY 1, 2
)
SELECT month_year, party, new_registrations,
       CAST(sum(new_registrations) OVER (PARTITION BY party ORDER BY month_year ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS cumulative,
       CASE WHEN count(*) OVER w = 3 THEN avg(new_registrations) OVER w END AS rolling_3mo
FROM m WINDOW w AS (PARTITION BY party ORDER BY month_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

PRECINCT_MARGIN_TURNOUT_SQL = _FLIPS + """
, s AS (
  SELECT DISTINCT precinct_id, CASE WHEN isnan(turnout_rate) THEN NULL ELSE turnout_rate END AS turnout_rate_2024,
         CASE WHEN isnan(pct_college_plus) THEN NULL ELSE pct_college_plus END AS pct_college_plus
  FROM (SELECT DISTINCT * FROM precinct_stats WHERE election_year = 2024)
)
SELECT f.precinct_id, d.district_name, p.county_fips AS county, f.dem_margin_2020, f.dem_margin_2024, f.margin_shift,
       s.turnout_rate_2024, s.pct_college_plus
FROM f LEFT JOIN s ON f.precinct_id = s.precinct_id LEFT JOIN precincts p ON f.precinct_id = p.precinct_id
LEFT JOIN districts d ON p.district_id = d.district_id"""


def election_chart_data(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """The table behind one election chart: ``vote_share``, ``turnout_trend``, ``flips``,
    ``quartiles`` or ``registrations``."""
    jobs = {
        "vote_share": district_vote_share,
        "turnout_trend": turnout_band,
        "flips": top_swings,
        "quartiles": quartile_box_stats,
        "registrations": cumulative_registrations,
    }
    if kind not in jobs:
        raise ValueError(f"unknown chart {kind!r}; choose one of {', '.join(jobs)}")
    return jobs[kind](spark, base)
