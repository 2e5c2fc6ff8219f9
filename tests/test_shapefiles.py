"""Boundary files written byte by byte for the test."""

import struct

import pytest

from civicspark.sources.shapefile import read_shapefiles


def _write(folder, name, squares):
    """One layer of made-up squares (x, y, side); None stands for a record without a shape."""
    shapes, index, rows, words = b"", b"", b"", 50
    for i, square in enumerate(squares):
        body = struct.pack("<i", 0)
        if square:
            x, y, side = square
            ring = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
            body = struct.pack("<i4d2i1i", 5, x, y, x + side, y + side, 1, 5, 0) + b"".join(struct.pack("<2d", *p) for p in ring)
        index += struct.pack(">2i", words, len(body) // 2)
        shapes += struct.pack(">2i", i + 1, len(body) // 2) + body
        words += 4 + len(body) // 2
        rows += b" " + f"É{i}".encode().ljust(6)
    field = struct.pack("<11sc4xB15x", b"NAME", b"C", 6)
    header = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(squares), 65, 7) + field + b"\x0d"
    for kind, data in (("shp", bytes(100) + shapes), ("shx", bytes(100) + index), ("dbf", header + rows + b"\x1a")):
        (folder / f"{name}.{kind}").write_bytes(data)


def test_layers_are_read_slice_by_slice(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    _write(tmp_path, "one", [(0.0, 0.0, 2.0), None, (5.0, 5.0, 1.0)])
    _write(tmp_path / "deep", "none", [])
    for records in (1, 2, 10):
        rows = sorted(read_shapefiles(spark, str(tmp_path), srid=5070, records_per_slice=records).collect(), key=lambda r: r.record)
        assert [(r.layer, r.record, r.attributes["NAME"]) for r in rows] == [("one", i, f"É{i}") for i in range(3)]
        assert rows[1].geometry is None and rows[0].geometry.srid == 5070
        assert [tuple(p) for p in rows[2].geometry.parts[0][0]] == [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]


def test_an_unknown_projection_is_an_error(spark, tmp_path):
    _write(tmp_path, "one", [(0.0, 0.0, 2.0)])
    with pytest.raises(Exception, match="unknown projection"):
        read_shapefiles(spark, str(tmp_path)).collect()
