import pytest

from civicspark.plans import charts
from oracle import assert_matches, duck_rows

CASES = [
    (charts.latest_cycle_results, charts.LATEST_CYCLE_RESULTS_SQL),
    (charts.district_vote_share, charts.DISTRICT_VOTE_SHARE_SQL),
    (charts.district_turnout_trend, charts.DISTRICT_TURNOUT_TREND_SQL),
    (charts.turnout_band, charts.TURNOUT_BAND_SQL),
    (charts.precinct_flips, charts.PRECINCT_FLIPS_SQL),
    (charts.top_swings, charts.TOP_SWINGS_SQL),
    (charts.turnout_quartiles, charts.TURNOUT_QUARTILES_SQL),
    (charts.quartile_box_stats, charts.QUARTILE_BOX_STATS_SQL),
    (charts.cumulative_registrations, charts.CUMULATIVE_REGISTRATIONS_SQL),
    (charts.precinct_margin_turnout, charts.PRECINCT_MARGIN_TURNOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, job, sql):
    assert assert_matches(job(spark, sf01), sql, sf01, rel=1e-7) > 0
    assert_matches(job(spark, odd), sql, odd, rel=1e-7)


def test_approx_quantiles_within_rank_error(spark, sf01):
    got = charts.turnout_quantiles_approx(spark, sf01).collect()
    _, rows = duck_rows(charts.TURNOUT_QUARTILES_SQL, sf01)
    by_q = {}
    for r in rows:
        by_q.setdefault(r[3], []).append(r[2])
    for g in got:
        vals = sorted(by_q[g["quartile"]])
        n = len(vals)
        assert g["n"] == n
        for p, v in ((0.25, g["q1"]), (0.5, g["median"]), (0.75, g["q3"])):
            import math

            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
