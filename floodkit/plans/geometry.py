"""Row-by-row geometry jobs: measure, repair, reproject, split and filter zones.

Each is a projection or filter over the zone table with JVM geometry functions,
so they run as one scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.session import prepare
from floodkit.sources import layers as L
from floodkit.sources.tables import read_table

SLIVER_AREA = 0.25
METRIC_SRIDS = (3035, 32632, 7791)
GEOGRAPHIC_SRIDS = (4326,)
TARGET_SRID = 3035


def _zones(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "hazard_zones")


def repaired(g) -> Column:
    """Zero-distance buffer repair (polygonal result, empty for lines and points)."""
    return geo.buffer0(g)


def keep_valid_polygons(df: DataFrame, min_area: float = SLIVER_AREA, geom: str = "geometry", srid: int | None = None) -> DataFrame:
    """Repair ``geom`` and keep rows whose repaired geometry is a non-empty
    Polygon or MultiPolygon with area strictly above ``min_area``.

    The test is on the whole row, not on each part. Adds ``area``. An area limit
    has no meaning in degrees, so ``srid`` 4326 is refused.
    """
    if srid is not None and srid in GEOGRAPHIC_SRIDS:
        raise ValueError("an area limit needs a coordinate system in metres")
    out = df.withColumn(geom, geo.once(repaired(F.col(geom)))).withColumn("area", geo.area(geom))
    return out.where(geo.is_polygonal(geom) & ~geo.is_empty(geom) & (F.col("area") > F.lit(float(min_area))))


def repair_geometries(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null zone geometry repaired by the zero-distance buffer."""
    z = _zones(spark, root).where(F.col("geometry").isNotNull())
    r = z.select("fid", repaired(F.col("geometry")).alias("geometry"))
    return r.select(
        "fid",
        geo.is_empty("geometry").alias("is_empty"),
        geo.num_polygons("geometry").alias("n_parts"),
        geo.area("geometry").alias("area"),
        "geometry",
    )


def reproject_features(spark: SparkSession, root: str, target_srid: int = TARGET_SRID) -> DataFrame:
    """Every non-null zone geometry transformed vertex by vertex from its layer's CRS."""
    prepare(spark)
    z = L.zones(spark, root, "geometry").where(F.col("geometry").isNotNull())
    t = z.select(
        "fid",
        F.col("layer_srid").alias("srid"),
        geo.transform("geometry", F.col("layer_srid"), F.lit(int(target_srid))).alias("geometry"),
    )
    b = geo.bounds("geometry")
    return t.select(
        "fid",
        "srid",
        geo.num_points("geometry").alias("n_vertices"),
        b[0].alias("xmin"),
        b[1].alias("ymin"),
        b[2].alias("xmax"),
        b[3].alias("ymax"),
        "geometry",
    )


def measure_features(spark: SparkSession, root: str) -> DataFrame:
    """Type, emptiness, vertex count, planar area and envelope of each stored geometry."""
    z = _zones(spark, root).where(F.col("geometry").isNotNull())
    b = geo.bounds("geometry")
    return z.select(
        "fid",
        geo.geom_type("geometry").alias("geom_type"),
        geo.is_empty("geometry").alias("is_empty"),
        geo.num_points("geometry").alias("n_vertices"),
        geo.area("geometry").alias("area"),
        b[0].alias("xmin"),
        b[1].alias("ymin"),
        b[2].alias("xmax"),
        b[3].alias("ymax"),
    )


def explode_polygons(spark: SparkSession, root: str) -> DataFrame:
    """One row per polygon part of each zone, attributes copied."""
    z = _zones(spark, root).where(F.col("geometry").isNotNull())
    parts = z.select(
        "fid", "layer_id", "return_period", F.posexplode(geo.polygon_parts("geometry")).alias("part", "geometry")
    )
    return parts.select(
        "fid",
        F.col("part").cast("int").alias("part"),
        "layer_id",
        "return_period",
        geo.geom_type("geometry").alias("geom_type"),
        geo.area("geometry").alias("area"),
        "geometry",
    )


def collapse_collections(spark: SparkSession, root: str) -> DataFrame:
    """Geometry collections replaced by their polygonal content; empty results dropped."""
    z = _zones(spark, root).where(F.col("geometry").isNotNull())
    c = z.select("fid", geo.collapse_collection("geometry").alias("geometry"))
    c = c.where(F.col("geometry").isNotNull() & ~geo.is_empty("geometry"))
    return c.select("fid", geo.geom_type("geometry").alias("geom_type"), geo.area("geometry").alias("area"), "geometry")


def filter_polygonal(spark: SparkSession, root: str) -> DataFrame:
    """Zones stored as Polygon or MultiPolygon, without repair."""
    z = _zones(spark, root).select("fid", "layer_id", "geometry", geo.geom_type("geometry").alias("geom_type"))
    return z.where(F.col("geom_type").isin(*geo.POLYGONAL_TYPES)).select("fid", "layer_id", "geom_type", "geometry")


def drop_empty_geometries(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose geometry is present and has at least one coordinate."""
    z = _zones(spark, root).select("fid", "layer_id", "geometry")
    return z.where(F.col("geometry").isNotNull() & ~geo.is_empty("geometry"))


def filter_valid_geometries(spark: SparkSession, root: str, min_area: float = SLIVER_AREA, layers: list[int] | None = None) -> DataFrame:
    """Repaired zones that are polygonal, non-empty and above the sliver limit.

    Reads all layers in metres, or those named in ``layers``; naming one in degrees is an error.
    """
    prepare(spark)
    z = L.zones(spark, root, "geometry")
    if layers is not None:
        z = z.where(F.col("layer_id").isin(*layers))
        if z.where(F.col("layer_srid").isin(*GEOGRAPHIC_SRIDS)).limit(1).count():
            raise ValueError("an area limit needs layers in metres")
    z = z.where(F.col("layer_srid").isin(*METRIC_SRIDS))
    return keep_valid_polygons(z.select("fid", "geometry"), min_area).select("fid", "area", "geometry")


def area_audit(spark: SparkSession, root: str, min_area: float = SLIVER_AREA) -> DataFrame:
    """Per layer, feature count and total repaired area before and after cleaning."""
    z = _zones(spark, root).select("layer_id", repaired(F.col("geometry")).alias("g"))
    z = z.withColumn("a", geo.area("g"))
    kept = geo.is_polygonal("g") & ~geo.is_empty("g") & (F.col("a") > F.lit(float(min_area)))
    per = z.groupBy("layer_id").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("area_loaded"),
        F.count_if(kept).alias("n_cleaned"),
        F.coalesce(F.sum(F.when(kept, F.col("a"))), F.lit(0.0)).alias("area_cleaned"),
    )
    stages = F.explode(
        F.array(
            F.struct(F.lit("loaded").alias("stage"), F.col("n_loaded").alias("n"), F.col("area_loaded").alias("area")),
            F.struct(F.lit("cleaned").alias("stage"), F.col("n_cleaned").alias("n"), F.col("area_cleaned").alias("area")),
        )
    )
    return per.select("layer_id", stages.alias("s")).select("layer_id", "s.stage", "s.n", "s.area")
