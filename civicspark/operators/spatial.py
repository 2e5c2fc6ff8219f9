"""Boundary-layer jobs: projection, areas, centroids, WKT, and the precinct-to-district
overlay with its crosswalk.

Both layers are first cut into square grid tiles, every ring by itself, so that a district
outline is never copied to the precincts it meets: the two layers join on the tile, and a task
sees only the boundary inside it. A ring is clipped to its tile by Sutherland-Hodgman, which is
exact in area for concave rings.

Within a tile only areas are needed, not shapes. With shells counter-clockwise and holes
clockwise, the indicator of a region at (x, y) is the sum over its boundary edges above y that
span x of sigma = -sign(dx). The area shared by two rings is then the sum over pairs of
x-overlapping edges, one from each ring, of

    sigma_e * sigma_f * integral over the shared x-range of (min(y_e(x), y_f(x)) - y0) dx

where y0 is the lower side of the tile. This holds for concave, holed and multi-part shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import (
    SQM_PER_SQMI, SQMI_PER_SQM, is_empty, polygon_area, polygon_centroid, reproject, ring_signed_area, to_wkt,
)
from ..functions.numeric import round_even

# Side of an overlay tile in metres.
TILE = 4000.0
MIN_PIECE_SQM = 1.0
NOISE_SQM = 1e-6


def reproject_layer(layer: DataFrame, target: int = 4326, geom: str = "geometry") -> DataFrame:
    """The layer with every vertex moved to ``target``."""
    return layer.withColumn(geom, reproject(F.col(geom), target))


def add_area(layer: DataFrame, geom: str = "geometry", out: str = "area_sq_miles") -> DataFrame:
    """Area in square miles (planar, in the layer's units of metres), 4 dp half to even."""
    return layer.withColumn(out, round_even(polygon_area(F.col(geom)) / SQM_PER_SQMI, 4))


def add_centroids(layer: DataFrame, geom: str = "geometry") -> DataFrame:
    """Area-weighted centroid as ``centroid_lon`` and ``centroid_lat``, 6 dp half to even."""
    c = polygon_centroid(F.col(geom))
    return layer.withColumns({"centroid_lon": round_even(c["x"], 6), "centroid_lat": round_even(c["y"], 6)})


def add_wkt(layer: DataFrame, geom: str = "geometry", out: str = "geometry_wkt") -> DataFrame:
    """Well-known text of the geometry (null when missing or empty)."""
    return layer.withColumn(out, to_wkt(F.col(geom)))


def layer_profile(layer: DataFrame, name: str, geom: str = "geometry") -> DataFrame:
    """Feature counts per geometry kind and SRID (null geometry under null, null)."""
    g = F.col(geom)
    return layer.groupBy(F.lit(name).alias("layer"), g["kind"].alias("kind"), g["srid"].alias("srid")).agg(
        F.count(F.lit(1)).alias("features")
    )


def rings(layer: DataFrame, key: str, geom: str = "geometry") -> DataFrame:
    """One row per ring: key, ring array ``_v`` and ``_orient`` (+1 when the ring already
    has the orientation of its role: shells counter-clockwise, holes clockwise)."""
    g = F.col(geom)
    parts = layer.filter(~is_empty(g)).select(key, F.posexplode(g["parts"]).alias("_part", "_rings"))
    r = parts.select(key, F.posexplode("_rings").alias("_ring", "_v"))
    r = r.withColumn("_area", ring_signed_area(F.col("_v"))).filter(F.col("_area") != 0)
    role = F.when(F.col("_ring") == 0, F.lit(1)).otherwise(F.lit(-1))
    return r.withColumn("_orient", F.when(F.col("_area") > 0, F.lit(1)).otherwise(F.lit(-1)) * role).drop("_area")


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` bound once to the lambda variable ``v``: the value's
    expression is not repeated however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _clip_stage(ring: Column, inside, cut) -> Column:
    """One Sutherland-Hodgman pass of an open ring against one half-plane."""
    def clip(pts):
        n = F.size(pts)
        empty = F.filter(pts, lambda p: F.lit(False))

        def step(i):
            cur = F.get(pts, i)
            prev = F.get(pts, F.pmod(i - 1 + n, n))
            return F.when(
                inside(cur), F.when(inside(prev), F.array(cur)).otherwise(F.array(cut(prev, cur), cur))
            ).otherwise(F.when(inside(prev), F.array(cut(prev, cur))).otherwise(empty))

        return F.when(n > 0, F.flatten(F.transform(F.sequence(F.lit(0), n - 1), step))).otherwise(pts)

    return _let(ring, clip)


def _at_x(x: Column):
    def cut(a, b):
        y = a["y"] + (b["y"] - a["y"]) * (x - a["x"]) / (b["x"] - a["x"])
        return F.struct(x.alias("x"), y.alias("y"))
    return cut


def _at_y(y: Column):
    def cut(a, b):
        x = a["x"] + (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"])
        return F.struct(x.alias("x"), y.alias("y"))
    return cut


def _cut_into_strips(pieces: DataFrame, axis: str, strip: str, size: float) -> DataFrame:
    """Each open ring ``_v`` cut along one axis into strips of width ``size``, numbered ``strip``.

    The outer explode keeps Spark from evaluating the cuts a second time in a filter of its own.
    """
    first, last = (F.floor(end(f"_v.{axis}") / size).cast("long") for end in (F.array_min, F.array_max))
    cut_at = _at_x if axis == "x" else _at_y

    def cut(number: Column) -> Column:
        low, high = number * F.lit(size), (number + 1) * F.lit(size)
        above = _clip_stage(F.col("_v"), lambda p: p[axis] >= low, cut_at(low))
        return F.struct(number.alias("number"), _clip_stage(above, lambda p: p[axis] <= high, cut_at(high)).alias("ring"))

    kept = [c for c in pieces.columns if c != "_v"]
    out = pieces.select(*kept, F.explode_outer(F.transform(F.sequence(first, last), cut)).alias("_strip"))
    return out.filter(F.size("_strip.ring") >= 3).select(*kept, F.col("_strip.number").alias(strip), F.col("_strip.ring").alias("_v"))


def tiled_rings(ring_rows: DataFrame, size: float = TILE) -> DataFrame:
    """Closed rings ``_v`` cut into the grid tiles (``_cx, _cy``) they touch; other columns are kept."""
    pieces = ring_rows.withColumn("_v", F.slice("_v", 1, F.size("_v") - 1))
    pieces = _cut_into_strips(_cut_into_strips(pieces, "x", "_cx", size), "y", "_cy", size)
    return pieces.withColumn("_v", F.concat("_v", F.slice("_v", 1, 1)))


def _edge_pieces(layer: DataFrame, key: str, side: str, size: float) -> DataFrame:
    """Per ring and tile: the non-vertical edges with their sigma, and the box around them."""
    pieces = tiled_rings(rings(layer, key).select(F.col(key).alias(f"_{side}"), "_orient", "_v"), size)
    ends = F.arrays_zip(F.slice("_v", 1, F.size("_v") - 1).alias("a"), F.slice("_v", 2, F.size("_v") - 1).alias("b"))

    def edge(e: Column) -> Column:
        x1, x2 = e["a"]["x"], e["b"]["x"]
        return F.struct(x1.alias("x1"), e["a"]["y"].alias("y1"), x2.alias("x2"), e["b"]["y"].alias("y2"),
                        (-F.signum(x2 - x1) * F.col("_orient")).alias("sigma"))

    box = [end(f"_v.{c}").alias(f"_{side}{c}{i}")
           for c in "xy" for i, end in enumerate((F.array_min, F.array_max))]
    return pieces.select(f"_{side}", "_cx", "_cy", *box,
                         F.filter(F.transform(ends, edge), lambda e: e["sigma"] != 0).alias(f"_{side}_edges"))


def _line_at(x1: Column, y1: Column, x2: Column, y2: Column, x: Column) -> Column:
    return y1 + (y2 - y1) * (x - x1) / (x2 - x1)


def overlay_areas(precincts: DataFrame, districts: DataFrame, precinct_key: str = "geoid20",
                  district_key: str = "district", cell: float = TILE) -> DataFrame:
    """Area shared by every precinct and district whose covered regions overlap (square
    metres). Both layers must be in the same planar system; ``cell`` is the side of a tile."""
    p = _edge_pieces(precincts, precinct_key, "p", cell)
    d = _edge_pieces(districts, district_key, "d", cell)
    met = p.join(d, ["_cx", "_cy"]).filter(
        (F.col("_px0") < F.col("_dx1")) & (F.col("_dx0") < F.col("_px1"))
        & (F.col("_py0") < F.col("_dy1")) & (F.col("_dy0") < F.col("_py1")))
    y0 = F.col("_cy") * F.lit(cell)
    j = met.select("_p", "_d", y0.alias("_y0"), "_d_edges", F.explode_outer("_p_edges").alias("_f"))
    j = j.select("_p", "_d", "_y0", "_f", F.explode_outer("_d_edges").alias("_e"))
    a = F.greatest(F.least("_f.x1", "_f.x2"), F.least("_e.x1", "_e.x2"))
    b = F.least(F.greatest("_f.x1", "_f.x2"), F.greatest("_e.x1", "_e.x2"))
    j = j.withColumns({"_a": a, "_b": b}).filter(F.col("_a") < F.col("_b"))

    def height(edge: str, x: Column) -> Column:
        e, base = F.col(edge), F.col("_y0")
        return _line_at(e["x1"], e["y1"] - base, e["x2"], e["y2"] - base, x)

    j = j.withColumns({f"{edge}{x}": height(edge, F.col(x)) for edge in ("_e", "_f") for x in ("_a", "_b")})
    da, db = F.col("_e_a") - F.col("_f_a"), F.col("_e_b") - F.col("_f_b")
    xc = F.col("_a") + (F.col("_b") - F.col("_a")) * da / (da - db)
    yc = height("_e", xc)
    ma, mb = F.least("_e_a", "_f_a"), F.least("_e_b", "_f_b")
    whole = (F.col("_b") - F.col("_a")) * (ma + mb) / 2
    split = ((xc - F.col("_a")) * (ma + yc) + (F.col("_b") - xc) * (yc + mb)) / 2
    shared = F.col("_e.sigma") * F.col("_f.sigma") * F.when(da * db < 0, split).otherwise(whole)
    areas = j.groupBy("_p", "_d").agg(F.sum(shared).alias("intersection_sqm"))
    return areas.filter(F.col("intersection_sqm") > NOISE_SQM).select(
        F.col("_p").alias(precinct_key), F.col("_d").alias(district_key), "intersection_sqm"
    )


def area_shares(overlay: DataFrame, precincts: DataFrame, precinct_key: str = "geoid20",
                min_sqm: float = MIN_PIECE_SQM) -> DataFrame:
    """Pieces above ``min_sqm`` with the precinct's own area, square miles and share."""
    own = precincts.select(precinct_key, polygon_area(F.col("geometry")).alias("precinct_area_sqm"))
    j = overlay.filter(F.col("intersection_sqm") > min_sqm).join(own, precinct_key)
    return j.select(
        precinct_key, "district", "precinct_area_sqm",
        round_even(F.col("intersection_sqm") * SQMI_PER_SQM, 4).alias("intersection_area_sqmi"),
        round_even(F.col("intersection_sqm") / F.col("precinct_area_sqm"), 6).alias("pct_of_precinct"),
    )


def dominant_district(shares: DataFrame, precinct_key: str = "geoid20") -> DataFrame:
    """Per precinct: the district with the largest rounded share, ties to the smaller code."""
    best = F.min_by(F.struct(F.col("district"), F.col("pct_of_precinct")),
                    F.struct(-F.col("pct_of_precinct"), F.col("district")))
    return shares.groupBy(precinct_key).agg(best.alias("_b")).select(
        precinct_key, F.col("_b.district").alias("dominant_district"), F.col("_b.pct_of_precinct").alias("max_share")
    )


def split_precincts(shares: DataFrame, precinct_key: str = "geoid20") -> DataFrame:
    """Per precinct: number of districts holding a piece, and whether it is more than one."""
    return shares.groupBy(precinct_key).agg(F.count_distinct("district").alias("districts")).withColumn(
        "is_split", F.col("districts") > 1
    )


def crosswalk(shares: DataFrame, precinct_key: str = "geoid20") -> DataFrame:
    """Pieces with the dominant district and the split flag on every row of the precinct.

    One window partitioned by precinct gives both, without a join back."""
    w = Window.partitionBy(precinct_key)
    order = Window.partitionBy(precinct_key).orderBy(F.col("pct_of_precinct").desc(), F.col("district").asc())
    return shares.select(
        precinct_key, "district", "intersection_area_sqmi", "pct_of_precinct",
        F.first("district").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("dominant_district"),
        (F.count(F.lit(1)).over(w) > 1).alias("is_split"),
    )


def crosswalk_summary(xw: DataFrame, precinct_key: str = "geoid20") -> DataFrame:
    """Precincts, whole and split, split share, districts and rows, in one aggregation."""
    p = F.col(precinct_key)
    g = xw.agg(
        F.count_distinct(p).alias("total_precincts"),
        F.count_distinct(F.when(~F.col("is_split"), p)).alias("whole_precincts"),
        F.count_distinct(F.when(F.col("is_split"), p)).alias("split_precincts"),
        F.count_distinct("district").alias("districts"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(
        "total_precincts", "whole_precincts", "split_precincts",
        F.when(F.col("total_precincts") > 0, F.col("split_precincts") / F.col("total_precincts"))
        .otherwise(F.lit(0.0)).alias("split_share"),
        "districts", "rows",
    )


def uncovered_share(overlay: DataFrame, precincts: DataFrame, precinct_key: str = "geoid20") -> DataFrame:
    """Per precinct with a geometry: its area, the part covered by any district and the
    share left uncovered (gaps of the district layer), 6 dp half to even."""
    own = precincts.filter(~is_empty(F.col("geometry"))).select(
        precinct_key, polygon_area(F.col("geometry")).alias("precinct_area_sqm"))
    covered = overlay.groupBy(precinct_key).agg(F.sum("intersection_sqm").alias("covered_sqm"))
    j = own.join(covered, precinct_key, "left").fillna(0.0, ["covered_sqm"])
    return j.select(
        precinct_key, "precinct_area_sqm", "covered_sqm",
        round_even(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("covered_sqm") / F.col("precinct_area_sqm")), 6)
        .alias("uncovered_share"),
    )


def allocate(values: DataFrame, xw: DataFrame, shapes: DataFrame, value_cols: list[str], keys: list[str],
             precinct_key: str = "geoid20") -> DataFrame:
    """Precinct values (keyed by precinct_id) spread over districts by area share and summed."""
    link = shapes.select("precinct_id", precinct_key).join(xw.select(precinct_key, "district", "pct_of_precinct"),
                                                           precinct_key)
    j = values.join(link, "precinct_id")
    return j.groupBy("district", *keys).agg(
        *[F.sum(F.col(c) * F.col("pct_of_precinct")).alias(f"allocated_{c}") for c in value_cols]
    )
