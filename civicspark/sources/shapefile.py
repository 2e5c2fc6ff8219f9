"""Boundary files (ESRI shapefile sets: .shp geometry, .shx index, .dbf attributes, .prj
projection) read as a table.

Spark's own file reader opens the files, so any path that Spark can read will do. The index file tells
where records lie; each layer is cut there into slices of records, which are spread over the cluster and
decoded in parallel. One task holds the files of one layer while it cuts them (the format allows 2 GB).

Polygons come back as the geometry struct used throughout the library: per part, the shell
counter-clockwise followed by its holes clockwise (shapefiles store shells clockwise; holes are given to
the shell before them). A layer whose .prj is missing or not recognised takes the ``srid`` argument.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GEOMETRY_TYPE = "struct<srid:int,kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
SCHEMA = f"layer string, record int, attributes map<string,string>, geometry {GEOMETRY_TYPE}"
#: Records that a task decodes at once.
RECORDS_PER_SLICE = 5000


def srid_from_prj(text: str) -> int | None:
    """EPSG code of the common projection texts: CONUS Albers on NAD83, NAD83, WGS 84."""
    t = text.upper().replace(" ", "_")
    if "ALBERS" in t and ("NAD83" in t or "NAD_1983" in t or "NORTH_AMERICAN_DATUM_1983" in t):
        return 5070
    if t.startswith("GEOGCS") and ("WGS_1984" in t or "WGS84" in t):
        return 4326
    if t.startswith("GEOGCS") and ("NAD83" in t or "NAD_1983" in t):
        return 4269
    return None


def _signed_area(ring: list[tuple[float, float]]) -> float:
    x0, y0 = ring[0]
    s = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        s += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return s / 2.0


def decode_polygon(content: bytes) -> dict | None:
    """One .shp record's content to the geometry struct (None for a null or empty shape)."""
    (shape_type,) = struct.unpack_from("<i", content, 0)
    if shape_type == 0:
        return None
    if shape_type not in (5, 15, 25):
        raise ValueError(f"shape type {shape_type} is not a polygon")
    num_parts, num_points = struct.unpack_from("<2i", content, 36)
    starts = list(struct.unpack_from(f"<{num_parts}i", content, 44))
    pts = struct.unpack_from(f"<{2 * num_points}d", content, 44 + 4 * num_parts)
    bounds = starts + [num_points]
    parts: list[list[list[dict]]] = []
    for a, b in zip(bounds, bounds[1:]):
        ring = [(pts[2 * i], pts[2 * i + 1]) for i in range(a, b)]
        if len(ring) < 4:
            continue
        area = _signed_area(ring)
        as_dicts = [{"x": x, "y": y} for x, y in reversed(ring)]
        if area < 0 or not parts:
            parts.append([as_dicts if area < 0 else [{"x": x, "y": y} for x, y in ring]])
        else:
            parts[-1].append(as_dicts)
    if not parts:
        return None
    return {"kind": "Polygon" if len(parts) == 1 else "MultiPolygon", "parts": parts}


def _fields(header: bytes) -> list[tuple[str, int, int]]:
    """Name, place in the record and length of every attribute field."""
    fields, offset = [], 1
    for at in range(32, len(header) - 31, 32):
        if header[at] == 0x0D:
            break
        name = header[at : at + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, offset, header[at + 16]))
        offset += header[at + 16]
    return fields


def _number(content: Column, first: Column | int, size: int, little: bool = False) -> Column:
    """Unsigned number in ``size`` bytes of a binary column, from the 1-based place ``first``."""
    places = range(size - 1, -1, -1) if little else range(size)
    digits = F.concat(*[F.hex(F.substr(content, F.lit(first) + i, F.lit(1))) for i in places])
    return F.conv(digits, 16, 10).cast("long")


def _slices(layers: DataFrame, records: int) -> DataFrame:
    """Each layer cut into slices of ``records`` records, with their part of every file."""
    shx, shp, dbf = F.col("shx"), F.col("shp"), F.col("dbf")
    total = ((F.length(shx) - 100) / 8).cast("int")
    width, start = _number(dbf, 11, 2, little=True), _number(dbf, 9, 2, little=True)

    def cut(first: Column) -> Column:
        last = F.least(first + records, total) - 1
        begin = _number(shx, 101 + 8 * first, 4) * 2
        end = _number(shx, 101 + 8 * last, 4) * 2 + 8 + _number(shx, 105 + 8 * last, 4) * 2
        return F.struct(
            first.alias("first"), (last - first + 1).alias("count"), F.substr(shp, (begin + 1).cast("int"), (end - begin).cast("int")).alias("shapes"),
            F.substr(dbf, (start + width * first + 1).cast("int"), (width * (last - first + 1)).cast("int")).alias("rows"))

    cuts = F.when(total > 0, F.transform(F.sequence(F.lit(0), total - 1, F.lit(records)), cut))
    return layers.select("layer", "prj", F.substr(dbf, F.lit(1), start.cast("int")).alias("header"), width.cast("int").alias("width"),
                         F.explode(cuts).alias("slice")).select("layer", "prj", "header", "width", "slice.*")


def read_shapefiles(spark: SparkSession, path: str, srid: int | None = None, records_per_slice: int = RECORDS_PER_SLICE,
                    encoding: str = "utf-8") -> DataFrame:
    """All boundary layers under ``path`` as rows of layer, record, attributes, geometry."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{shp,shx,dbf,prj}").load(path).select(
        F.regexp_replace("path", r"\.[^.]+$", "").alias("stem"), F.regexp_extract("path", r"\.([^.]+)$", 1).alias("kind"), "content")
    layers = files.groupBy("stem").agg(*[F.max(F.when(F.col("kind") == kind, F.col("content"))).alias(kind) for kind in ("shp", "shx", "dbf", "prj")])
    whole = layers.filter("shp IS NOT NULL").withColumn("layer", F.regexp_extract("stem", "[^/]+$", 0))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                system = srid_from_prj((part.prj or b"").decode("utf-8", "replace")) or srid
                if system is None:
                    raise ValueError(f"unknown projection of layer {part.layer}; pass its srid")
                fields, at, rows = _fields(part.header), 0, []
                for i in range(part.count):
                    size = 2 * struct.unpack_from(">i", part.shapes, at + 4)[0]
                    shape = decode_polygon(part.shapes[at + 8 : at + 8 + size])
                    at += 8 + size
                    record = part.rows[i * part.width : (i + 1) * part.width]
                    held = {name: record[o : o + n].decode(encoding, errors="replace").strip() or None for name, o, n in fields}
                    rows.append((part.layer, part.first + i, held, shape and {"srid": system, **shape}))
                yield pd.DataFrame(rows, columns=["layer", "record", "attributes", "geometry"])

    return _slices(whole, records_per_slice).repartition("layer", "first").mapInPandas(decode, SCHEMA)
