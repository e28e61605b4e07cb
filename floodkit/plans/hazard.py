"""Hazard maps: the end-to-end vector jobs.

Every job gives each piece of ground to the most frequent flood class (lowest
return period) by subtracting higher-priority zones from lower-priority ones.
The subtraction is settled cell by cell on a grid
(:func:`floodkit.operators.overlay.subtract_partners`); whole districts or
classes are never collected into one task. Where a job also has to leave files
behind, it writes them once and returns the rows read back, so nothing is
computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.functions import attributes as A
from floodkit.functions import geo
from floodkit.operators.aggregate import union_area_by_key
from floodkit.operators.dissolve import dissolve
from floodkit.operators.overlay import clip_to_masks, resolve_by_priority, subtract_partners
from floodkit.plans.geometry import SLIVER_AREA, keep_valid_polygons
from floodkit.operators.spatial_join import BOX, grid_side
from floodkit.plans.overlays import NATIONAL_SRID, boxed, district_masks, merged_layer_nodes, national_rows, repaired_rows
from floodkit.session import materialize, output_dir, prepare, spread
from floodkit.sources import layers as L
from floodkit.sources.sinks import write_and_read

TARGET_SRID = 3035


def _risk(df: DataFrame, risk: str) -> DataFrame:
    return df.where(F.col("risk") == risk)


def stack(parts: list[tuple[DataFrame, int]]) -> DataFrame:
    """Union rows by column name after checking that all parts share one CRS.

    ``parts`` pairs each DataFrame with its SRID; mixing units silently would make
    every later area and overlay meaningless, so differing SRIDs raise ``ValueError``.
    """
    if len({srid for _, srid in parts}) > 1:
        raise ValueError("cannot stack layers in different coordinate systems")
    out = parts[0][0]
    for df, _ in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def to_target(df: DataFrame, srid_col: str = "layer_srid", geom: str = "geometry", srid: int = TARGET_SRID) -> DataFrame:
    """Transform ``geom`` from each row's CRS to ``srid``."""
    return df.withColumn(geom, geo.once(geo.transform(geom, F.col(srid_col), F.lit(int(srid)))))


# ---------------------------------------------------------------- national hierarchy


def hierarchy_rows(spark: SparkSession, root: str) -> DataFrame:
    """H whole, M minus H, L minus (H and M): the national three-class map."""
    z = boxed(national_rows(spark, root).select("fid", "risk", "geometry"))
    cell = grid_side(z)
    h = _risk(z, "H")
    m = subtract_partners(_risk(z, "M"), h, cell=cell)
    # H plus the trimmed M covers exactly the ground of H plus the original M.
    low = subtract_partners(_risk(z, "L"), z.where(F.col("risk").isin("H", "M")), cell=cell)
    return stack([(h.drop(*BOX), NATIONAL_SRID), (m, NATIONAL_SRID), (low, NATIONAL_SRID)]).select(
        "fid", "risk", geo.area("geometry").alias("area"), "geometry"
    )


def national_hazard_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """The national map by class; written as one folder per class, the whole folder being the stack."""
    prepare(spark)
    return write_and_read(hierarchy_rows(spark, root), output_dir(spark, "national_hazard_hierarchy", root), ["risk"])


def class_area_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per class of the national map: features, ground covered (overlaps once) and summed area."""
    prepare(spark)
    rows = materialize(hierarchy_rows(spark, root))
    covered = union_area_by_key(rows, ["risk"], "geometry")
    counts = rows.groupBy("risk").agg(F.count(F.lit(1)).alias("n_features"), F.sum("area").alias("area_sum"))
    return counts.join(covered, "risk").select("risk", "n_features", "area", "area_sum")


# ---------------------------------------------------------------- district map


def district_map_rows(spark: SparkSession, root: str, rp_by_class: dict[str, int] | None = None, min_area: float = SLIVER_AREA) -> DataFrame:
    """National classes clipped to every district, resolved with sliver filtering.

    Per district: M minus H; H and the trimmed M are filtered (repair, polygonal,
    area above ``min_area``); L minus the filtered H and M, filtered again. The
    filter runs before L is cut, so L keeps the ground of removed slivers.
    """
    rps = rp_by_class or A.NATIONAL_CLASS_RP
    z = boxed(national_rows(spark, root).select("fid", "risk", "geometry"))
    masks = materialize(district_masks(spark, root, NATIONAL_SRID))
    clipped = clip_to_masks(z, masks, mask_key="adb")
    rp = F.create_map(*[x for k, v in rps.items() for x in (F.lit(k), F.lit(int(v)))])
    clipped = boxed(clipped.withColumn("rp", rp[F.col("risk")].cast("int")))
    cell = grid_side(clipped, keys=["adb"])
    h = _risk(clipped, "H")
    m = subtract_partners(_risk(clipped, "M"), h, keys=["adb"], cell=cell)
    hm = boxed(keep_valid_polygons(spread(h.drop(*BOX).unionByName(m)), min_area))
    low = subtract_partners(_risk(clipped, "L"), hm.drop("area"), keys=["adb"], cell=cell)
    low = keep_valid_polygons(low, min_area)
    hm = hm.drop(*BOX)
    return hm.unionByName(low).select("fid", "adb", "rp", "area", "geometry")


def district_hazard_map(spark: SparkSession, root: str) -> DataFrame:
    """The flagship district map, written as one folder per district."""
    prepare(spark)
    return write_and_read(district_map_rows(spark, root), output_dir(spark, "district_hazard_map", root), ["adb"])


def hazard_area_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Ground per district and return period in the district map, overlaps counted once."""
    prepare(spark)
    rows = materialize(district_map_rows(spark, root))
    return union_area_by_key(rows, ["adb", "rp"], "geometry").select("adb", "rp", "area")


# ---------------------------------------------------------------- district layers


def _classified_3035(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    prepare(spark)
    z = L.classified_zones(spark, root, "geometry", *cols)
    return to_target(spread(z.where(F.col("geometry").isNotNull())))


def hazard_hierarchy_fixed_rp(spark: SparkSession, root: str) -> DataFrame:
    """District layers without return periods: fixed RP per class, then M minus H and L minus (H and M)."""
    prepare(spark)
    no_rp = ~(F.array_contains("fields", "returnPeriod") | F.array_contains("fields", "returnPeri"))
    z = _classified_3035(spark, root).where(no_rp)
    rp = F.create_map(*[x for k, v in A.FIXED_CLASS_RP.items() for x in (F.lit(k), F.lit(int(v)))])
    z = repaired_rows(z.select("fid", F.col("layer_adb").alias("adb"), "risk", rp[F.col("risk")].cast("int").alias("rp"), "geometry"))
    z = boxed(z)
    cell = grid_side(z, keys=["adb"])
    h = _risk(z, "H")
    m = subtract_partners(_risk(z, "M"), h, keys=["adb"], cell=cell)
    low = subtract_partners(_risk(z, "L"), z.where(F.col("risk").isin("H", "M")), keys=["adb"], cell=cell)
    rows = stack([(h.drop(*BOX), TARGET_SRID), (m, TARGET_SRID), (low, TARGET_SRID)]).select(
        "fid", "adb", "rp", "risk", geo.area("geometry").alias("area"), "geometry"
    )
    out = write_and_read(rows, output_dir(spark, "hazard_hierarchy_fixed_rp", root), ["risk"])
    return out.select("fid", "adb", "rp", "area", "geometry")


def dissolve_then_overlay(spark: SparkSession, root: str, min_area: float = SLIVER_AREA) -> DataFrame:
    """Dissolve each district's classes by return period, then M minus H and L minus M only."""
    prepare(spark)
    z = _classified_3035(spark, root).select("fid", F.col("layer_adb").alias("adb"), "risk", "rp", "geometry")
    z = keep_valid_polygons(z, min_area).drop("area")
    d = boxed(dissolve(z, ["adb", "risk", "rp"]).drop("n_members", "area"))
    cell = grid_side(d, keys=["adb"])
    h = _risk(d, "H")
    m = subtract_partners(_risk(d, "M"), h, keys=["adb"], cell=cell)
    low = subtract_partners(_risk(d, "L"), _risk(d, "M"), keys=["adb"], cell=cell)
    rows = stack([(h.drop(*BOX), TARGET_SRID), (m, TARGET_SRID), (low, TARGET_SRID)])
    rows = rows.withColumn("area", geo.area("geometry")).where(F.col("area") > F.lit(float(min_area)))
    rows = rows.select("fid", "adb", "risk", "rp", "area", "geometry")
    return write_and_read(rows, output_dir(spark, "dissolve_then_overlay", root), ["risk"])


def dissolve_district(spark: SparkSession, root: str) -> DataFrame:
    """Each merged district layer dissolved by return period; one folder per source layer."""
    prepare(spark)
    nodes = merged_layer_nodes(spark, root)
    d = dissolve(nodes, ["layer_id", "rp"], attrs=["adb"])
    rows = d.select("fid", "layer_id", "adb", "rp", "n_members", "area", "geometry")
    return write_and_read(rows, output_dir(spark, "dissolve_district", root), ["layer_id"])


def merge_rows(spark: SparkSession, root: str, *carry: str) -> DataFrame:
    """All district layers in EPSG:3035 with an integer return period and district code.

    ``carry`` names further columns of the zones to keep.
    """
    prepare(spark)
    z = L.zones(spark, root, "geometry", "return_period", "return_period_num", *carry).where(F.col("national_risk").isNull())
    parsed = A.parse_return_period("return_period", "return_period_num")
    cleaned = A.clean_return_period(parsed, F.col("name_risk"), F.col("declares_rp"))
    v = F.col("return_period_num")
    merged_rp = F.when(v.isNotNull() & ~F.isnan(v) & (v > 0) & ~v.isin(9999.0, 7777.0), v)
    rp = F.when(F.col("name_risk").isNotNull(), cleaned).when(F.col("is_merged"), merged_rp)
    z = z.withColumn("rp", rp).where(F.col("rp").isNotNull() & F.col("geometry").isNotNull())
    z = repaired_rows(to_target(spread(z)))
    return z.select(
        "fid",
        F.round("rp").cast("int").alias("rp"),
        F.col("layer_adb").alias("adb"),
        geo.area("geometry").alias("area"),
        "geometry",
        *carry,
    )


def merge_districts(spark: SparkSession, root: str) -> DataFrame:
    """The merged district layer, written once."""
    prepare(spark)
    return write_and_read(merge_rows(spark, root), output_dir(spark, "merge_districts", root))


def national_hazard_map(spark: SparkSession, root: str) -> DataFrame:
    """The district map in EPSG:3035 stacked with the merged district layers."""
    prepare(spark)
    national = district_map_rows(spark, root)
    national = national.withColumn("geometry", geo.transform("geometry", F.lit(NATIONAL_SRID), F.lit(TARGET_SRID)))
    national = national.select("fid", "adb", "rp", F.lit("national").alias("source"), "geometry")
    district = merge_rows(spark, root).select("fid", "adb", "rp", F.lit("district").alias("source"), "geometry")
    rows = stack([(national, TARGET_SRID), (district, TARGET_SRID)])
    rows = rows.select("fid", "adb", "rp", "source", geo.area("geometry").alias("area"), "geometry")
    return write_and_read(rows, output_dir(spark, "national_hazard_map", root), ["adb"])


# ---------------------------------------------------------------- priority overlays


def class_layer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Classified zones in EPSG:3035, repaired, with overlaps resolved inside each class."""
    z = _classified_3035(spark, root).select("fid", "risk", F.col("layer_name").alias("layer"), "rp", "geometry")
    z = boxed(repaired_rows(z))
    r = resolve_by_priority(z, keys=["risk"])
    return r.select("fid", "risk", "layer", "rp", geo.area("geometry").alias("area"), "geometry")


def resolve_overlaps_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Within each class, every piece of ground kept by the lowest (rp, fid)."""
    prepare(spark)
    return class_layer_rows(spark, root).select("fid", "risk", "rp", "area", "geometry")


def build_class_layers(spark: SparkSession, root: str) -> DataFrame:
    """One resolved layer per class, written as one folder per class."""
    prepare(spark)
    return write_and_read(class_layer_rows(spark, root), output_dir(spark, "build_class_layers", root), ["risk"])


def merge_by_lowest_rp(spark: SparkSession, root: str) -> DataFrame:
    """The class layers merged so every piece of ground keeps the lowest return period overall."""
    prepare(spark)
    per_class = write_and_read(class_layer_rows(spark, root), output_dir(spark, "merge_by_lowest_rp/classes", root), ["risk"])
    merged = resolve_by_priority(boxed(per_class.drop("area")), keys=[], layer="risk")
    merged = merged.where(geo.is_polygonal("geometry"))
    rows = merged.select("fid", "risk", "rp", geo.area("geometry").alias("area"), "geometry")
    return write_and_read(rows, output_dir(spark, "merge_by_lowest_rp/merged", root))


def adjacent_class_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Per district, M minus H and L minus M only, stacked with H, without dissolving."""
    prepare(spark)
    z = L.classified_zones(spark, root, "geometry").where(geo.is_polygonal("geometry"))
    z = z.select("fid", F.col("layer_adb").alias("adb"), "risk", "layer_srid", "geometry")
    z = boxed(to_target(repaired_rows(spread(z))).drop("layer_srid"))
    cell = grid_side(z, keys=["adb"])
    h = _risk(z, "H")
    m = subtract_partners(_risk(z, "M"), h, keys=["adb"], cell=cell)
    low = subtract_partners(_risk(z, "L"), _risk(z, "M"), keys=["adb"], cell=cell)
    rows = repaired_rows(stack([(h.drop(*BOX), TARGET_SRID), (m, TARGET_SRID), (low, TARGET_SRID)]))
    rows = rows.select("fid", "adb", "risk", geo.area("geometry").alias("area"), "geometry")
    return write_and_read(rows, output_dir(spark, "adjacent_class_overlay", root), ["risk"])
