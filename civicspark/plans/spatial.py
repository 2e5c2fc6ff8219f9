"""Boundary jobs over precinct_shapes and district_shapes, and the crosswalk-weighted
results and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import draft_maps, equality, reshape, swing
from ..operators import spatial as ops
from ..operators.coverage import boundary_gaps
from ..operators.map_repair import repaired_map
from ..sources.tables import Warehouse
from .census import join_demographics


def reproject_layer(spark: SparkSession, base: str) -> DataFrame:
    """The precinct layer moved to longitude and latitude (EPSG:4326)."""
    return ops.reproject_layer(Warehouse(spark, base).precinct_shapes, 4326).select(
        "geoid20", "precinct_id", "name", "geometry"
    )


def precinct_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Area-weighted centroid of each precinct in degrees."""
    return ops.add_centroids(reproject_layer(spark, base)).select("geoid20", "centroid_lon", "centroid_lat")


def precinct_areas(spark: SparkSession, base: str) -> DataFrame:
    """Area of each precinct in square miles (EPSG:5070)."""
    return ops.add_area(Warehouse(spark, base).precinct_shapes).select("geoid20", "area_sq_miles")


def geometry_wkt(spark: SparkSession, base: str) -> DataFrame:
    """WKT of each precinct geometry as stored."""
    return ops.add_wkt(Warehouse(spark, base).precinct_shapes).select("geoid20", "geometry_wkt")


def layer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Feature counts per layer, geometry kind and SRID."""
    wh = Warehouse(spark, base)
    return ops.layer_profile(wh.precinct_shapes, "precinct_shapes").unionByName(
        ops.layer_profile(wh.district_shapes, "district_shapes")
    )


def layer_to_table(spark: SparkSession, base: str, keep_geometry: bool = True) -> DataFrame:
    """Precinct attributes with centroid in degrees, area in square miles and WKT in 4326."""
    layer = ops.add_area(Warehouse(spark, base).precinct_shapes)
    moved = ops.add_centroids(ops.reproject_layer(layer, 4326))
    if keep_geometry:
        moved = ops.add_wkt(moved)
    table = moved.drop("geometry")
    return reshape.sanitize_columns(table, "gis").select(
        "geoid20", "precinct_id", "name", "centroid_lon", "centroid_lat", "area_sq_miles",
        *(["geometry_wkt"] if keep_geometry else []),
    )


def write_layer_table(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> str:
    """Write the flattened precinct layer (no geometry struct) as Parquet at ``out``."""
    layer_to_table(spark, base).write.mode(mode).parquet(out)
    return out


def overlay_areas(spark: SparkSession, base: str) -> DataFrame:
    """Shared area of every overlapping precinct and district (square metres)."""
    wh = Warehouse(spark, base)
    return ops.overlay_areas(wh.precinct_shapes, wh.district_shapes)


def precinct_uncovered_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each precinct's area that no district covers."""
    return ops.uncovered_share(overlay_areas(spark, base), Warehouse(spark, base).precinct_shapes)


def district_boundary_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Area per county that the draft district map leaves in no district."""
    wh = Warehouse(spark, base)
    return boundary_gaps(wh.precinct_shapes, wh.draft_district_shapes)


def draft_map_repair(spark: SparkSession, base: str, tolerance: float = 100.0) -> DataFrame:
    """The draft map with every piece of land in one district and no slivers between neighbours."""
    return repaired_map(Warehouse(spark, base).draft_district_shapes, tolerance)


def draft_map_report(spark: SparkSession, base: str) -> DataFrame:
    """People, past votes and compactness of every district of the draft map."""
    wh = Warehouse(spark, base)
    return draft_maps.draft_map_report(
        wh.draft_district_shapes, draft_maps.assigned_precincts(wh.precinct_shapes, wh.draft_district_shapes),
        draft_maps.precinct_people(join_demographics(spark, base), wh.voters), swing.certified_results(wh.election_results))


def write_draft_map_report(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> int:
    """Write the report and its flagged districts under ``out``; returns how many precincts lie in no draft district."""
    draft_map_report(spark, base).write.mode(mode).parquet(f"{out}/report")
    spark.read.parquet(f"{out}/report").filter("flagged").write.mode(mode).parquet(f"{out}/flagged")
    wh = Warehouse(spark, base)
    inside = draft_maps.assigned_precincts(wh.precinct_shapes, wh.draft_district_shapes)
    return wh.precinct_shapes.select("precinct_id").distinct().join(inside, "precinct_id", "left_anti").count()


def area_shares(spark: SparkSession, base: str) -> DataFrame:
    """Pieces over 1 m² with their square miles and share of the precinct."""
    return ops.area_shares(overlay_areas(spark, base), Warehouse(spark, base).precinct_shapes)


def dominant_district(spark: SparkSession, base: str) -> DataFrame:
    """The district holding the largest share of each precinct."""
    return ops.dominant_district(area_shares(spark, base))


def split_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Number of districts per precinct and whether it is split."""
    return ops.split_precincts(area_shares(spark, base))


def build_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """Precinct-to-district crosswalk with dominant district and split flag.

    The result is checkpointed to the session's checkpoint folder; an empty overlay is an error.
    """
    xw = ops.crosswalk(area_shares(spark, base)).checkpoint(eager=True)
    if xw.isEmpty():
        raise ValueError("no precinct overlaps any district")
    return xw


def write_crosswalk(spark: SparkSession, base: str, out: str, mode: str = "errorifexists") -> str:
    """Write the crosswalk table as Parquet at ``out``."""
    build_crosswalk(spark, base).write.mode(mode).parquet(out)
    return out


def crosswalk_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the crosswalk."""
    return ops.crosswalk_summary(build_crosswalk(spark, base))


def crosswalk_district_results(spark: SparkSession, base: str) -> DataFrame:
    """GENERAL votes per district, year and party allocated by precinct area shares."""
    wh = Warehouse(spark, base)
    votes = wh.election_results.filter(F.col("election_type") == "GENERAL").groupBy(
        "precinct_id", "election_year", "party"
    ).agg(F.sum("votes").alias("votes"))
    out = ops.allocate(votes, build_crosswalk(spark, base), wh.precinct_shapes, ["votes"], ["election_year", "party"])
    return out.select("district", "election_year", "party", F.col("allocated_votes"))


def district_registration_balance(spark: SparkSession, base: str) -> DataFrame:
    """Active voters allocated to districts by area share, with deviation from the ideal."""
    wh = Warehouse(spark, base)
    active = wh.voters.filter(F.col("registration_status") == "ACTIVE").groupBy("precinct_id").agg(
        F.count(F.lit(1)).alias("voters")
    )
    pop = ops.allocate(active, build_crosswalk(spark, base), wh.precinct_shapes, ["voters"], [])
    pop = pop.select("district", F.col("allocated_voters").alias("population"))
    return equality.population_deviation(pop, plan_col=None, id_col="district")


def _shoelace(ring: str) -> str:
    return (f"abs(list_sum([({ring}[i].x - {ring}[1].x) * ({ring}[i + 1].y - {ring}[1].y) - "
            f"({ring}[i + 1].x - {ring}[1].x) * ({ring}[i].y - {ring}[1].y) "
            f"FOR i IN range(1, len({ring}))]) / 2)")


PRECINCT_AREAS_SQL = f"""
SELECT geoid20, CASE WHEN geometry IS NULL OR len(flatten(flatten(geometry.parts))) = 0 THEN NULL ELSE
  round_even(list_sum([list_sum([CASE WHEN j = 1 THEN {_shoelace('part[j]')} ELSE -{_shoelace('part[j]')} END
                                 FOR j IN range(1, len(part) + 1)]) FOR part IN geometry.parts]) / 2589988.11, 4)
  END AS area_sq_miles
FROM precinct_shapes"""

LAYER_PROFILE_SQL = """
SELECT 'precinct_shapes' AS layer, geometry.kind AS kind, geometry.srid AS srid, count(*) AS features
FROM precinct_shapes GROUP BY ALL
UNION ALL
SELECT 'district_shapes', geometry.kind, geometry.srid, count(*) FROM district_shapes GROUP BY ALL"""


def _num_text(v: str) -> str:
    return f"regexp_replace(CAST({v} AS VARCHAR), '\\.0$', '')"


_RING_TEXT = "'(' || array_to_string([" + _num_text("v.x") + " || ' ' || " + _num_text("v.y") + " FOR v IN ring], ', ') || ')'"
_PART_TEXT = "'(' || array_to_string([" + _RING_TEXT + " FOR ring IN part], ', ') || ')'"

GEOMETRY_WKT_SQL = f"""
SELECT geoid20, CASE
  WHEN geometry IS NULL OR len(flatten(flatten(geometry.parts))) = 0 THEN NULL
  WHEN geometry.kind = 'MultiPolygon'
    THEN 'MULTIPOLYGON (' || array_to_string([{_PART_TEXT} FOR part IN geometry.parts], ', ') || ')'
  ELSE 'POLYGON ' || [{_PART_TEXT} FOR part IN geometry.parts][1]
  END AS geometry_wkt
FROM precinct_shapes"""
