"""Contact list, export comparison, model table and boundary gaps on small made-up rows and the sample tables."""

from datetime import date

import pytest
from civicspark.operators.reconcile import reconcile
from civicspark.operators.spatial import overlay_areas

GEOM = "struct<srid:int,kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
VOTERS = "voter_id long, precinct_id long, district_id int, registration_status string, date_of_birth date"
BALLOTS = "ballot_id long, voter_id long, precinct_id long, election_year int, election_type string"


def shape(*parts):
    return {"srid": 5070, "kind": "MultiPolygon", "parts": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]}


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_export_comparison_takes_the_latest_of_repeated_ids(spark):
    columns = "voter_id string, county_fips string, first_name string, last_name string, precinct_id string, registration_date date, registration_status string"

    def row(voter, last, day):
        return (voter, "01001", "Ana", last, "12", day, "ACTIVE")

    early, late = date(2010, 1, 1), date(2020, 1, 1)
    # 1: the later row counts; 2: a row with a date before one without; 3: of equal dates the name last in order; 4: rows without dates
    standing = [row("1", "New", late), row("1", "Old", early), row("2", "Zed", None), row("2", "Lee", early),
                row("3", "Abel", late), row("3", "Zed", late), row("4", None, None), row("4", "Lee", None), row(None, "Lee", late)]
    export = [row("1", "New", late), row("2", "Lee", early), row("3", "Abel", late), row("4", "Roy", early)]
    found = reconcile(spark.createDataFrame(export, columns), spark.createDataFrame(standing, columns))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {"3": ("CHANGED", ["last_name"]), "4": ("CHANGED", ["last_name"])}
    # each field goes through the shuffle once, not a second time to order the rows of an id
    assert "max_by" not in found._jdf.queryExecution().executedPlan().toString()


def test_detailed_outline_spans_tiles(spark):
    import math

    # a circle drawn with 2,000 corners over many tiles, against four squares that share it evenly
    circle = [(1000 * math.cos(i * math.pi / 1000), 1000 * math.sin(i * math.pi / 1000)) for i in range(2000)]
    district = spark.createDataFrame([("c", shape([[*circle, circle[0]]]))], f"district string, geometry {GEOM}")
    corners = spark.createDataFrame([(f"{x}{y}", shape([square(x, y, x + 2000, y + 2000)])) for x in (-2000, 0) for y in (-2000, 0)],
                                    f"geoid20 string, geometry {GEOM}")
    for size in (170.0, 4000.0):
        got = [r.intersection_sqm for r in overlay_areas(corners, district, cell=size).collect()]
        assert got == pytest.approx([1000 * 1000 * math.sin(math.pi / 1000) * 250] * 4)
