
import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.functions.geometry import Albers, polygon_area, polygon_centroid, to_wkt
from civicspark.operators import spatial as ops
from civicspark.plans import spatial
from oracle import assert_matches

GEOM = "struct<srid:int,kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def poly(*rings, kind="Polygon", srid=5070):
    return {"srid": srid, "kind": kind, "parts": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]}


def square(x0, y0, x1, y1, ccw=True):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return pts if ccw else pts[::-1]


@pytest.mark.parametrize("job,sql", [(spatial.precinct_areas, spatial.PRECINCT_AREAS_SQL),
                                     (spatial.layer_profile, spatial.LAYER_PROFILE_SQL)])
def test_matches_sql(spark, sf01, odd, job, sql):
    assert assert_matches(job(spark, sf01), sql, sf01) > 0
    assert_matches(job(spark, odd), sql, odd)


def test_area_centroid_with_hole(spark):
    g = poly(square(0, 0, 10, 10), square(2, 2, 4, 4, ccw=False))
    df = spark.createDataFrame([(g,)], f"g {GEOM}")
    r = df.select(polygon_area(F.col("g")).alias("a"), polygon_centroid(F.col("g")).alias("c")).first()
    assert r["a"] == pytest.approx(96.0)
    # moments: 100*(5,5) - 4*(3,3) = (488, 488) over 96
    assert r["c"]["x"] == pytest.approx(488 / 96) and r["c"]["y"] == pytest.approx(488 / 96)


def test_wkt_forms(spark):
    g1 = poly(square(0, 0, 1.5, 1))
    g2 = {"srid": 5070, "kind": "MultiPolygon", "parts": [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0},
                                                            {"x": 0.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]],
                                                          [[{"x": 5.0, "y": 5.0}, {"x": 6.0, "y": 5.0},
                                                            {"x": 5.0, "y": 6.0}, {"x": 5.0, "y": 5.0}]]]}
    df = spark.createDataFrame([(g1,), (g2,), (None,)], f"g {GEOM}")
    got = [r[0] for r in df.select(to_wkt(F.col("g"))).collect()]
    assert got[0] == "POLYGON ((0 0, 1.5 0, 1.5 1, 0 1, 0 0))"
    assert got[1] == "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)), ((5 5, 6 5, 5 6, 5 5)))"
    assert got[2] is None


def test_albers_round_trip_and_origin(spark):
    df = spark.createDataFrame([(0.0, 0.0), (250000.0, 1500000.0)], "x double, y double")
    a = Albers()
    inv = df.select(a.inverse(F.col("x"), F.col("y")).alias("p")).select("p.x", "p.y").collect()
    assert inv[0]["x"] == pytest.approx(-96.0, abs=1e-9) and inv[0]["y"] == pytest.approx(23.0, abs=1e-9)
    back = spark.createDataFrame([(r["x"], r["y"]) for r in inv], "lon double, lat double").select(
        a.forward(F.col("lon"), F.col("lat")).alias("p")).select("p.x", "p.y").collect()
    assert back[1]["x"] == pytest.approx(250000.0, abs=1e-6) and back[1]["y"] == pytest.approx(1500000.0, abs=1e-6)


def _clip(subject, xmin, ymin, xmax, ymax):
    """Sutherland-Hodgman clip of a closed ring against a rectangle (test oracle)."""
    def clip_edge(pts, inside, cut):
        out = []
        for i in range(len(pts)):
            a, b = pts[i - 1], pts[i]
            if inside(b):
                if not inside(a):
                    out.append(cut(a, b))
                out.append(b)
            elif inside(a):
                out.append(cut(a, b))
        return out

    def cx(a, b, x):
        t = (x - a[0]) / (b[0] - a[0])
        return (x, a[1] + t * (b[1] - a[1]))

    def cy(a, b, y):
        t = (y - a[1]) / (b[1] - a[1])
        return (a[0] + t * (b[0] - a[0]), y)

    pts = subject[:-1]
    for inside, cut in ((lambda p: p[0] >= xmin, lambda a, b: cx(a, b, xmin)),
                        (lambda p: p[0] <= xmax, lambda a, b: cx(a, b, xmax)),
                        (lambda p: p[1] >= ymin, lambda a, b: cy(a, b, ymin)),
                        (lambda p: p[1] <= ymax, lambda a, b: cy(a, b, ymax))):
        pts = clip_edge(pts, inside, cut)
        if not pts:
            return 0.0
    xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    return abs(np.dot(xs, np.roll(ys, -1)) - np.dot(ys, np.roll(xs, -1))) / 2


def test_overlay_matches_rectangle_clipping(spark, sf01):
    got = {(r["geoid20"], r["district"]): r["intersection_sqm"] for r in spatial.overlay_areas(spark, sf01).collect()}
    shapes = duckdb.sql(f"SELECT geoid20, geometry FROM '{sf01}/precinct_shapes.parquet'").fetchall()
    dists = duckdb.sql(f"SELECT district, geometry FROM '{sf01}/district_shapes.parquet'").fetchall()
    want = {}
    for gid, g in shapes:
        if g is None or not g["parts"] or not any(r for p in g["parts"] for r in p):
            continue
        for did, dg in dists:
            ring = dg["parts"][0][0]
            box = (min(p["x"] for p in ring), min(p["y"] for p in ring), max(p["x"] for p in ring),
                   max(p["y"] for p in ring))
            a = 0.0
            for part in g["parts"]:
                for k, r in enumerate(part):
                    v = _clip([(p["x"], p["y"]) for p in r], *box)
                    a += v if k == 0 else -v
            if a > 1e-6:
                want[(gid, did)] = a
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-6)


def test_overlay_concave_and_hole(spark):
    # an L-shaped precinct with a hole, and a district that is a concave U
    l_shape = [(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10), (0, 0)]
    hole = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
    u_shape = [(-1, -1), (12, -1), (12, 12), (8, 12), (8, 2), (3, 2), (3, 12), (-1, 12), (-1, -1)]
    p = spark.createDataFrame([("p", poly(l_shape, hole))], f"geoid20 string, geometry {GEOM}")
    d = spark.createDataFrame([("d", poly(u_shape))], f"district string, geometry {GEOM}")
    got = ops.overlay_areas(p, d, cell=3.0).first()["intersection_sqm"]
    # L area 64, hole 1; the U misses [3,8]x[2,12] which overlaps L in [3,8]x[2,4] (10) and [3,4]x[4,10] (6)
    assert got == pytest.approx(64 - 1 - 16)


def test_crosswalk_shares_and_summary(spark, sf01):
    xw = spatial.build_crosswalk(spark, sf01)
    rows = xw.collect()
    per = {}
    for r in rows:
        per.setdefault(r["geoid20"], []).append(r)
    for gid, rs in per.items():
        assert len({r["dominant_district"] for r in rs}) == 1
        assert all(r["is_split"] == (len(rs) > 1) for r in rs)
        assert sum(r["pct_of_precinct"] for r in rs) <= 1.0 + 1e-5
    s = spatial.crosswalk_summary(spark, sf01).first()
    assert s["rows"] == len(rows) and s["total_precincts"] == len(per)


@pytest.mark.parametrize("job,sql", [(spatial.geometry_wkt, spatial.GEOMETRY_WKT_SQL)])
def test_wkt_matches_sql(spark, sf01, odd, job, sql):
    assert assert_matches(job(spark, sf01), sql, sf01) > 0
    assert_matches(job(spark, odd), sql, odd)


def test_overlay_multipart_district_with_hole(spark):
    p = spark.createDataFrame([("p", poly(square(0, 0, 10, 10)))], f"geoid20 string, geometry {GEOM}")
    district = {"srid": 5070, "kind": "MultiPolygon", "parts": [
        [[{"x": float(x), "y": float(y)} for x, y in square(-5, -5, 5, 15)],
         [{"x": float(x), "y": float(y)} for x, y in square(1, 1, 3, 3, ccw=False)]],
        [[{"x": float(x), "y": float(y)} for x, y in square(8, 4, 20, 6)]],
    ]}
    d = spark.createDataFrame([("d", district)], f"district string, geometry {GEOM}")
    # [0,5]x[0,10] less the 2x2 hole, plus [8,10]x[4,6]
    assert ops.overlay_areas(p, d).first()["intersection_sqm"] == pytest.approx(46 + 4)


def test_uncovered_share(spark):
    p = spark.createDataFrame([("p", poly(square(0, 0, 10, 10))), ("q", poly(square(50, 50, 60, 60)))],
                              f"geoid20 string, geometry {GEOM}")
    d = spark.createDataFrame([("d", poly(square(-5, -5, 7, 15)))], f"district string, geometry {GEOM}")
    got = {r["geoid20"]: r["uncovered_share"] for r in ops.uncovered_share(ops.overlay_areas(p, d), p).collect()}
    assert got == {"p": 0.3, "q": 1.0}


def test_layer_table_agrees_with_the_separate_jobs(spark, sf01):
    table = {r["geoid20"]: r for r in spatial.layer_to_table(spark, sf01).collect()}
    cents = {r["geoid20"]: r for r in spatial.precinct_centroids(spark, sf01).collect()}
    areas = {r["geoid20"]: r["area_sq_miles"] for r in spatial.precinct_areas(spark, sf01).collect()}
    assert set(table) == set(cents) == set(areas)
    for gid, r in table.items():
        assert r["area_sq_miles"] == areas[gid]
        assert r["centroid_lon"] == cents[gid]["centroid_lon"] and r["centroid_lat"] == cents[gid]["centroid_lat"]
        assert (r["geometry_wkt"] is None) == (r["centroid_lon"] is None)
        if r["geometry_wkt"] is not None:
            assert r["geometry_wkt"].startswith(("POLYGON ((-", "MULTIPOLYGON (((-"))
    moved = spatial.reproject_layer(spark, sf01).select(
        "geoid20", F.col("geometry.srid").alias("srid"),
        F.size(F.flatten(F.flatten(F.col("geometry.parts")))).alias("n")).collect()
    src = spark.read.parquet(f"{sf01}/precinct_shapes.parquet").select(
        "geoid20", F.size(F.flatten(F.flatten(F.col("geometry.parts")))).alias("n")).collect()
    assert {r["geoid20"]: r["n"] for r in moved} == {r["geoid20"]: r["n"] for r in src}
    assert {r["srid"] for r in moved if r["srid"] is not None} == {4326}
