"""The draft map report on a made-up map of rectangles, where shared areas follow from the corners."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.operators import draft_maps
from civicspark.plans import spatial

SHAPE = "struct<srid:int,kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def _box(x0, y0, x1, y1):
    return (5070, "Polygon", [[[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]])


def _shared(a, b):
    return max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(0, min(a[3], b[3]) - max(a[1], b[1]))


def test_report_equals_a_plain_search(spark):
    rng = np.random.default_rng(8)
    drafts = {7 - i: (3000 * i, 0, 3000 * i + 3000, 9000) for i in range(4)}
    corners = rng.integers(-10, 115, (60, 2)) * 100
    shapes = [(i // 2, (int(x), int(y), int(x) + 900, int(y) + 700)) for i, (x, y) in enumerate(corners)]
    shapes += [(90, (2500, 0, 3500, 1000)), (91, (50_000, 0, 51_000, 100))]
    layer = spark.createDataFrame([(p, _box(*map(float, b))) for p, b in shapes], f"precinct_id long, geometry {SHAPE}")
    plan = spark.createDataFrame([(d, f"{d:03d}", _box(*map(float, b))) for d, b in drafts.items()] + [(50, "050", None)],
                                 f"draft_id long, district string, geometry {SHAPE}")
    home = {}
    for p in {p for p, _ in shapes}:
        area = {d: sum(_shared(b, own) for q, own in shapes if q == p) for d, b in drafts.items()}
        best = max(area, key=lambda d: (area[d], -d))
        if area[best] > 1:
            home[p] = best
    found = draft_maps.assigned_precincts(layer, plan)
    assert {r.precinct_id: r.draft_id for r in found.collect()} == home and 90 in home and 91 not in home

    people = spark.createDataFrame([(p, float(p)) for p in home if p != 3], "precinct_id long, people double")
    votes = spark.createDataFrame([(p, 2024, "GENERAL", party, p * k) for p in home for party, k in (("DEM", 2), ("REP", 3))] + [(0, 2020, "GENERAL", "DEM", 99)],
                                  "precinct_id long, election_year int, election_type string, party string, votes long")
    rows = {r.draft_id: r for r in draft_maps.draft_map_report(plan, found, people, votes).collect()}
    assert set(rows) == set(drafts)
    lived = {d: sum(p for p, h in home.items() if h == d and p != 3) for d in drafts}
    ideal = sum(lived.values()) / len(drafts)
    for d, r in rows.items():
        own = [p for p, h in home.items() if h == d]
        assert (r.precincts, r.dem_votes, r.rep_votes, r.population) == (len(own), 2 * sum(own), 3 * sum(own), lived[d])
        assert r.deviation_pct == pytest.approx((lived[d] - ideal) / ideal, abs=1e-6) and r.flagged == (abs(r.deviation_pct) > 0.05)
        assert r.compactness == pytest.approx(4 * math.pi * 27e6 / 24_000**2)
    empty = draft_maps.draft_map_report(plan, found, people.limit(0), votes).collect()
    assert all(r.population == 0 and r.ideal_population is None and r.flagged is None for r in empty)


def test_people_are_divided_by_active_voters(spark):
    homes = spark.createDataFrame([(1, "01001", 100.0), (2, "01001", 100.0), (3, None, None)], "precinct_id long, fips string, total_population double")
    voters = spark.createDataFrame([(p, s) for p, s, n in ((1, "ACTIVE", 3), (2, "ACTIVE", 1), (2, "PURGED", 5), (3, "ACTIVE", 2)) for _ in range(n)],
                                   "precinct_id long, registration_status string")
    assert {r.precinct_id: r.people for r in draft_maps.precinct_people(homes, voters).collect()} == {1: 75.0, 2: 25.0, 3: 0.0}


def test_report_of_the_sample_map(spark, sf01, tmp_path):
    outside = spatial.write_draft_map_report(spark, sf01, str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/report")
    assert report.agg(F.sum("precincts")).first()[0] + outside == spark.read.parquet(f"{sf01}/precinct_shapes.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/flagged").count() == report.filter("flagged").count()
