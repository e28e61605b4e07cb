"""Reports that compare layers, deliveries and rasters on the same ground.

Ground is always measured as the area of a union, so overlapping, repeated or split zones
count once. To compare two grounds, the areas of each and of both together are enough: what
only one of them holds is the whole less the other.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.operators.aggregate import union_area_by_key, union_by_key
from floodkit.operators.overlay import clip_to_masks
from floodkit.operators.spatial_join import with_bounds
from floodkit.plans import hazard, rasters
from floodkit.plans.geometry import SLIVER_AREA
from floodkit.plans.overlays import NATIONAL_SRID, boxed, repaired_rows
from floodkit.session import materialize, prepare
from floodkit.sources import layers as L
from floodkit.sources.tables import read_table

# Side of the squares, in metres, in which depth cells look up the zones around them.
LOOKUP_CELL = 640.0


def district_ground(spark: SparkSession, root: str) -> DataFrame:
    """``adb, geometry``: the union of each district's repaired boundaries in EPSG:3035."""
    d = read_table(spark, root, "district_bounds").select("adb", F.col("srid").alias("layer_srid"), "geometry")
    return materialize(union_by_key(repaired_rows(hazard.to_target(d)), ["adb"]))


def compared_ground(zones: DataFrame, masks: DataFrame, keys: list[str], sides: tuple[str, str]) -> DataFrame:
    """``keys, adb`` and the areas of both ``sides`` and of ``either``, inside each mask.

    ``zones`` has ``keys, id, side, geometry``, with ``side`` one of ``sides``.
    """
    cut = clip_to_masks(boxed(zones), masks, mask_key="adb", feature_id="id").withColumn("geometry", geo.polygonal("geometry"))
    cut = cut.where(~geo.is_empty("geometry")).withColumn("ground", F.explode(F.array("side", F.lit("either"))))
    areas = union_area_by_key(cut, [*keys, "adb", "ground"])
    each = [F.coalesce(F.max(F.when(F.col("ground") == g, F.col("area"))), F.lit(0.0)).alias(g) for g in (*sides, "either")]
    return areas.groupBy(*keys, "adb").agg(*each)


def source_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per district, the ground mapped by national layers only, by district layers only, and by both."""
    prepare(spark)
    z = L.zones(spark, root, "geometry").select(
        F.col("fid").alias("id"), F.when(F.col("national_risk").isNotNull(), "national").otherwise("district").alias("side"), "layer_srid", "geometry"
    )
    masks = district_ground(spark, root)
    g = compared_ground(repaired_rows(hazard.to_target(z)).drop("layer_srid"), masks, [], ("national", "district"))
    names = read_table(spark, root, "district_bounds").select("adb").distinct()

    def area(value):
        return F.coalesce(F.greatest(value, F.lit(0.0)), F.lit(0.0))

    return names.join(g, "adb", "left").select(
        "adb",
        area(F.col("either") - F.col("district")).alias("only_national"),
        area(F.col("either") - F.col("national")).alias("only_district"),
        area(F.col("national") + F.col("district") - F.col("either")).alias("both"),
    )


def last_two_deliveries(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` of each layer's latest time and the time before, as ``side`` after and before.

    Layers delivered only once give no row.
    """
    times = deliveries.select("layer_id", "delivered_at").distinct()
    last = times.groupBy("layer_id").agg(F.max("delivered_at").alias("last"))
    earlier = times.join(last, "layer_id").where(F.col("delivered_at") < F.col("last"))
    both = earlier.groupBy("layer_id", "last").agg(F.max("delivered_at").alias("previous"))
    d = deliveries.join(both, "layer_id").where(F.col("delivered_at").isin(F.col("last"), F.col("previous")))
    return d.withColumn("side", F.when(F.col("delivered_at") == F.col("last"), "after").otherwise("before")).drop("last", "previous")


def hazard_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per layer, district and return period, the ground gained and lost by the latest delivery."""
    prepare(spark)
    srid = read_table(spark, root, "layer_catalog").select("layer_id", F.col("srid").alias("layer_srid"))
    z = last_two_deliveries(read_table(spark, root, "zone_deliveries")).join(srid, "layer_id")
    z = repaired_rows(hazard.to_target(z)).select("layer_id", "rp", F.col("zone_id").alias("id"), "side", "geometry")
    g = compared_ground(z, district_ground(spark, root), ["layer_id", "rp"], ("before", "after"))
    g = g.where(F.greatest("before", "after") > SLIVER_AREA)
    return g.select(
        "layer_id",
        "adb",
        "rp",
        F.col("before").alias("area_before"),
        F.col("after").alias("area_after"),
        F.greatest(F.col("either") - F.col("before"), F.lit(0.0)).alias("gained"),
        F.greatest(F.col("either") - F.col("after"), F.lit(0.0)).alias("lost"),
    )


def river_hazard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per district, river and return period, the zones of the district layers and the ground they cover.

    Names of rivers differ in case, spacing and Unicode form from row to row. Spark has no
    function for the latter, so the distinct names are brought to one form in Python.
    """
    prepare(spark)

    # Nested, so that it is sent to executors whole and the library need not be installed there.
    def plain_name(name: str | None) -> str | None:
        composed = unicodedata.normalize("NFC", name or "").lower()
        return " ".join(unicodedata.normalize("NFC", composed).split()) or None

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    z = materialize(hazard.merge_rows(spark, root, "element_name").select("adb", "element_name", "rp", "geometry"))
    rivers = z.select("element_name").distinct().select(F.col("element_name").alias("_name"), plain("element_name").alias("river"))
    z = materialize(z.join(rivers, F.col("element_name").eqNullSafe(F.col("_name"))).select("adb", "river", "rp", "geometry"))
    keys = ["adb", "river", "rp"]
    counts = z.groupBy(*keys).agg(F.count("*").alias("n_zones"))
    areas = union_area_by_key(z, keys).select(*[F.col(k).alias(f"_{k}") for k in keys], "area")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return counts.join(areas, same, "left").select(*keys, "n_zones", F.coalesce("area", F.lit(0.0)).alias("area"))


def depth_by_hazard_class(spark: SparkSession, root: str) -> DataFrame:
    """Per district and flood class, the area with a water depth and the mean and largest depth.

    Zones are cut along a grid, and each depth cell is tested against the pieces of the
    square its centre falls in. A cell in several zones of a class counts once.
    """
    prepare(spark)
    zones = materialize(hazard.district_map_rows(spark, root).select(F.struct("adb", "rp").alias("of"), "geometry"))
    side, res = F.lit(LOOKUP_CELL), rasters.LATTICE_RES
    pieces = with_bounds(zones.select("of", F.explode(geo.grid_pieces("geometry", side)).alias("piece")), "piece")
    square = [F.floor((F.col(f"{a}min") + F.col(f"{a}max")) / 2 / side).alias(f"g{a}") for a in "xy"]
    pieces = pieces.select("of", "piece", *square)
    centre = geo.transform_xy((F.col("ix") + 0.5) * res, (F.col("iy") + 0.5) * res, F.lit(hazard.TARGET_SRID), F.lit(NATIONAL_SRID))
    cells = rasters.depth_mosaic(spark, root).withColumn("at", centre).select("ix", "iy", "depth", F.col("at")[0].alias("x"), F.col("at")[1].alias("y"))
    cells = cells.withColumn("gx", F.floor(F.col("x") / side)).withColumn("gy", F.floor(F.col("y") / side))
    inside = cells.join(pieces, ["gx", "gy"]).where(geo.covers_point("piece", "x", "y"))
    once = inside.groupBy("of", "ix", "iy").agg(F.max("depth").cast("double").alias("depth"))
    found = once.groupBy("of").agg(F.count("*").alias("n"), F.avg("depth").alias("mean_depth"), F.max("depth").alias("max_depth"))
    area = F.coalesce(F.col("n") * res * res, F.lit(0.0))
    return zones.select("of").distinct().join(found, "of", "left").select("of.adb", "of.rp", area.alias("depth_area"), "mean_depth", "max_depth")
