import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicspark.functions.geometry import Albers
from civicspark.functions.numeric import exact_ratio
from civicspark.functions.similarity import trigram_similarity, trigrams
from civicspark.functions.text import title_case
from civicspark.operators import equality
from civicspark.operators.ordering import ROW_INDEX, equal_count_bucket, global_row_index

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            want = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == float(want)


names = st.text(alphabet="abcdeéñ' -ABCXYZ", min_size=0, max_size=12)


@SETTINGS
@given(st.lists(st.tuples(names, names), min_size=1, max_size=20))
def test_trigram_similarity_is_a_symmetric_score(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    ga, gb = trigrams(F.col("a")), trigrams(F.col("b"))
    rows = df.select(trigram_similarity(ga, gb).alias("ab"), trigram_similarity(gb, ga).alias("ba"),
                     trigram_similarity(ga, ga).alias("aa"), F.size(ga).alias("n")).collect()
    for r in rows:
        assert 0.0 <= r["ab"] <= 1.0 and r["ab"] == r["ba"]
        assert r["aa"] == (1.0 if r["n"] > 0 else 0.0)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=20))
def test_title_case_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(title_case(F.col("s")).alias("s"))
    twice = once.select(title_case(F.col("s")).alias("s"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_deviations_sum_to_zero_per_plan(spark, rows):
    df = spark.createDataFrame([(p, str(i), str(v)) for i, (p, v) in enumerate(rows)],
                               "plan_id string, district string, totpop string")
    dev = equality.population_deviation(equality.parse_population(df))
    for r in dev.groupBy("plan_id").agg(F.sum("deviation").alias("s"), F.max("population").alias("m")).collect():
        assert abs(r["s"]) <= 1e-9 * r["m"] * 40


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60), st.integers(1, 7))
def test_row_index_and_buckets_follow_the_order(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    idx = global_row_index(df, [F.col("v").asc(), F.col("id").asc()], partitions=parts)
    n = len(values)
    got = idx.withColumn("q", equal_count_bucket(F.col(ROW_INDEX), F.lit(n), 4)).collect()
    order = sorted(range(n), key=lambda i: (values[i], i))
    assert sorted((r[ROW_INDEX], r["id"]) for r in got) == list(enumerate(order))
    sizes = [sum(1 for r in got if r["q"] == q) for q in range(1, 5)]
    assert sizes == [n // 4 + (1 if q < n % 4 else 0) for q in range(4)]
    for r in got:
        assert r["q"] == 1 + next(q for q in range(4) if r[ROW_INDEX] < sum(sizes[: q + 1]))


def _authalic_inverse(x, y):
    """Inverse Albers through the authalic latitude series (independent of the iteration)."""
    a = Albers()
    e2, e = a.e2, a.e
    dy = a.rho0 - y
    rho = math.hypot(x, dy)
    theta = math.atan2(x, dy)
    q = (a.c - rho * rho * a.n * a.n / (a.a * a.a)) / a.n
    qp = 1 - (1 - e2) / (2 * e) * math.log((1 - e) / (1 + e))
    beta = math.asin(q / qp)
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = (beta + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * math.sin(2 * beta)
           + (23 * e4 / 360 + 251 * e6 / 3780) * math.sin(4 * beta) + (761 * e6 / 45360) * math.sin(6 * beta))
    return math.degrees(a.lon0 + theta / a.n), math.degrees(phi)


@pytest.mark.parametrize("x,y", [(0.0, 0.0), (250000.0, 1500000.0), (-2000000.0, 3000000.0), (1800000.0, 500000.0)])
def test_inverse_projection_agrees_with_series(spark, x, y):
    a = Albers()
    r = spark.createDataFrame([(x, y)], "x double, y double").select(a.inverse(F.col("x"), F.col("y")).alias("p")).first()
    lon, lat = _authalic_inverse(x, y)
    assert r["p"]["x"] == pytest.approx(lon, abs=1e-9)
    assert r["p"]["y"] == pytest.approx(lat, abs=1e-7)


@pytest.mark.parametrize("job", ["turnout_report", "swing_report", "cohort_report", "duplicate_registrations",
                                 "turnout_quartiles", "build_crosswalk"])
def test_results_do_not_depend_on_partitioning(spark, sf01, job):
    from civicspark.plans import charts, cohorts, linkage, spatial, swing, turnout

    fn = {"turnout_report": turnout.turnout_report, "swing_report": swing.swing_report,
          "cohort_report": cohorts.cohort_report, "duplicate_registrations": linkage.duplicate_registrations,
          "turnout_quartiles": charts.turnout_quartiles, "build_crosswalk": spatial.build_crosswalk}[job]
    results = []
    for parts in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted((tuple(r) for r in fn(spark, sf01).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_row_index_spreads_a_hot_key(spark):
    # made-up rows: one value holds most rows
    df = spark.createDataFrame([(i, 7 if i % 10 else i) for i in range(400)], "id long, v long")
    idx = global_row_index(df, [F.col("v").asc()], partitions=4)
    got = idx.collect()
    assert sorted(r[ROW_INDEX] for r in got) == list(range(400))
    vals = [r["v"] for r in sorted(got, key=lambda r: r[ROW_INDEX])]
    assert vals == sorted(vals)
