"""Polygon geometry as column expressions over the geometry struct

    struct<srid int, kind string, parts array<array<array<struct<x double, y double>>>>>

(part, ring, vertex; the first ring of a part is its shell, later rings are holes; rings are
closed). Everything here is built from Spark's higher-order array functions, so it runs in
the JVM on the executors without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Square metres per square mile as used for boundary areas.
SQM_PER_SQMI = 2589988.11
# Square miles per square metre as used for crosswalk pieces.
SQMI_PER_SQM = 3.861e-7


def _cross_sum(ring: Column, x0: Column, y0: Column, weight=None) -> Column:
    """Sum over the ring's edges of the cross product of consecutive vertices (shifted to
    x0, y0), optionally times a per-edge weight built from the two vertices."""
    n = F.size(ring)

    def term(acc, i):
        a, b = ring[i], ring[i + 1]
        ax, ay, bx, by = a["x"] - x0, a["y"] - y0, b["x"] - x0, b["y"] - y0
        cross = ax * by - bx * ay
        return acc + (cross if weight is None else cross * weight(ax, ay, bx, by))

    return F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(0.0), term)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, positive when counter-clockwise."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return F.when(F.size(ring) >= 4, _cross_sum(ring, x0, y0) / 2.0).otherwise(F.lit(0.0))


def is_empty(geom: Column) -> Column:
    """True for a null geometry or one without vertices."""
    return geom.isNull() | (F.coalesce(F.size(F.flatten(F.flatten(geom["parts"]))), F.lit(0)) <= 0)


def polygon_area(geom: Column) -> Column:
    """Covered area: each part's shell minus its holes, whatever the ring orientation; parts
    summed. Null for a null or empty geometry."""
    def part_area(part):
        return F.aggregate(
            F.transform(part, lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring)))
                        .otherwise(-F.abs(ring_signed_area(ring)))),
            F.lit(0.0), lambda acc, v: acc + v,
        )

    total = F.aggregate(F.transform(geom["parts"], part_area), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(~is_empty(geom), total)


def boundary_length(geom: Column) -> Column:
    """Length of all rings of a geometry, holes included."""
    def ring_length(ring):
        steps = F.transform(F.sequence(F.lit(0), F.size(ring) - 2), lambda i: F.hypot(ring[i + 1]["x"] - ring[i]["x"], ring[i + 1]["y"] - ring[i]["y"]))
        return F.when(F.size(ring) >= 2, F.aggregate(steps, F.lit(0.0), lambda acc, v: acc + v)).otherwise(F.lit(0.0))

    return F.aggregate(F.transform(F.flatten(geom["parts"]), ring_length), F.lit(0.0), lambda acc, v: acc + v)


def polygon_centroid(geom: Column) -> Column:
    """Area-weighted centroid of the covered region (holes weighted negatively), planar,
    computed about the first vertex for precision. Struct<x, y>; null for empty geometry."""
    first = geom["parts"][0][0][0]
    x0, y0 = first["x"], first["y"]

    def ring_moments(ring, i):
        a = ring_signed_area(ring)
        role = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.when(a < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * role
        mx = _cross_sum(ring, x0, y0, lambda ax, ay, bx, by: ax + bx) / 6.0
        my = _cross_sum(ring, x0, y0, lambda ax, ay, bx, by: ay + by) / 6.0
        return F.struct((F.abs(a) * role).alias("a"), (mx * orient).alias("mx"), (my * orient).alias("my"))

    rings = F.flatten(F.transform(geom["parts"], lambda part: F.transform(part, ring_moments)))
    tot = F.aggregate(
        rings, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, r: F.struct((acc["a"] + r["a"]).alias("a"), (acc["mx"] + r["mx"]).alias("mx"),
                                (acc["my"] + r["my"]).alias("my")),
    )
    return F.when(~is_empty(geom) & (tot["a"] != 0),
                  F.struct((x0 + tot["mx"] / tot["a"]).alias("x"), (y0 + tot["my"] / tot["a"]).alias("y")))


def _fmt(v: Column) -> Column:
    """Shortest round-trip decimal text of a double, without a trailing '.0'."""
    s = v.cast("string")
    return F.regexp_replace(s, r"\.0$", "")


def to_wkt(geom: Column) -> Column:
    """POLYGON or MULTIPOLYGON text; rings in stored order; null for empty geometry."""
    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(F.transform(ring, lambda p: F.concat(_fmt(p["x"]), F.lit(" "),
                                                                                      _fmt(p["y"]))), ", "),
                        F.lit(")"))

    def part_text(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_text), ", "), F.lit(")"))

    parts = F.transform(geom["parts"], part_text)
    poly = F.concat(F.lit("POLYGON "), parts[0])
    multi = F.concat(F.lit("MULTIPOLYGON ("), F.array_join(parts, ", "), F.lit(")"))
    return F.when(~is_empty(geom), F.when(geom["kind"] == "MultiPolygon", multi).otherwise(poly))


# EPSG:5070, NAD83 / Conus Albers: GRS80 ellipsoid, standard parallels 29.5 and 45.5 N,
# latitude of origin 23 N, central meridian 96 W, no false easting or northing.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
ALBERS_PARALLELS = (29.5, 45.5)
ALBERS_ORIGIN = (23.0, -96.0)


class Albers:
    """Constants of the ellipsoidal Albers equal-area conic (Snyder, USGS PP 1395, ch. 14)."""

    def __init__(self, a=GRS80_A, f=GRS80_F, parallels=ALBERS_PARALLELS, origin=ALBERS_ORIGIN):
        self.a = a
        self.e2 = f * (2 - f)
        self.e = math.sqrt(self.e2)
        p1, p2 = (math.radians(p) for p in parallels)
        lat0, self.lon0 = math.radians(origin[0]), math.radians(origin[1])
        m1, m2 = self._m(p1), self._m(p2)
        q0, q1, q2 = self._q(lat0), self._q(p1), self._q(p2)
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.c = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.c - self.n * q0) / self.n

    def _m(self, phi):
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, phi):
        s, e = math.sin(phi), self.e
        return (1 - self.e2) * (s / (1 - self.e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def q_col(self, phi: Column) -> Column:
        s, e = F.sin(phi), self.e
        return F.lit(1 - self.e2) * (s / (1 - self.e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def inverse(self, x: Column, y: Column, iterations: int = 10) -> Column:
        """Metres to struct<x: longitude, y: latitude> in degrees."""
        a, n, e, e2 = self.a, self.n, self.e, self.e2
        dy = F.lit(self.rho0) - y
        rho = F.sqrt(x * x + dy * dy)
        theta = F.atan2(x, dy)
        q = (F.lit(self.c) - rho * rho * (n * n) / (a * a)) / n
        start = F.asin(F.least(F.greatest(q / 2.0, F.lit(-1.0)), F.lit(1.0)))

        def step(phi, _):
            s = F.sin(phi)
            one = 1 - e2 * s * s
            return phi + one * one / (2 * F.cos(phi)) * (
                q / (1 - e2) - s / one + F.log((1 - e * s) / (1 + e * s)) / (2 * e)
            )

        phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
        lon = F.lit(self.lon0) + theta / n
        return F.struct(F.degrees(lon).alias("x"), F.degrees(phi).alias("y"))

    def forward(self, lon: Column, lat: Column) -> Column:
        """Degrees to struct<x, y> in metres."""
        a, n = self.a, self.n
        phi = F.radians(lat)
        rho = F.lit(a) * F.sqrt(F.lit(self.c) - n * self.q_col(phi)) / n
        theta = (F.radians(lon) - F.lit(self.lon0)) * n
        return F.struct((rho * F.sin(theta)).alias("x"), (F.lit(self.rho0) - rho * F.cos(theta)).alias("y"))


GEOGRAPHIC = {4326, 4269}
PROJECTED = {5070}


def reproject(geom: Column, target: int) -> Column:
    """Every vertex moved to ``target`` (4326, 4269 or 5070; the two geographic systems are
    treated as one datum). A geometry already in the target system is returned unchanged."""
    if target not in GEOGRAPHIC | PROJECTED:
        raise ValueError(f"unsupported target srid {target}")
    albers = Albers()
    src = geom["srid"]

    def move(p):
        if target in GEOGRAPHIC:
            return albers.inverse(p["x"], p["y"])
        return albers.forward(p["x"], p["y"])

    moved_parts = F.transform(geom["parts"], lambda part: F.transform(part, lambda ring: F.transform(ring, move)))
    moved = F.struct(F.lit(target).alias("srid"), geom["kind"].alias("kind"), moved_parts.alias("parts"))
    same_datum = src.isin(*(GEOGRAPHIC if target in GEOGRAPHIC else PROJECTED))
    relabelled = F.struct(F.lit(target).alias("srid"), geom["kind"].alias("kind"), geom["parts"].alias("parts"))
    known = src.isin(*(GEOGRAPHIC | PROJECTED))
    return (
        F.when(geom.isNull(), geom)
        .when(src == target, geom)
        .when(same_datum, relabelled)
        .when(known, moved)
        .otherwise(F.raise_error(F.concat(F.lit("unsupported source srid "), src.cast("string"))))
    )
