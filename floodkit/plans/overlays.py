"""Spatial joins, overlays and dissolves over the zone layers.

These are the building blocks of the hazard maps, exposed as jobs of their own
so each step can be checked on the delivered data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.operators.aggregate import connected_components, union_by_key
from floodkit.operators.dissolve import dissolve, touch_edges
from floodkit.operators.overlay import clip_to_masks, intersect_pairs, subtract_partners
from floodkit.operators.spatial_join import box_pairs, choose_cell_size, intersecting_pairs, with_bounds
from floodkit.plans.geometry import SLIVER_AREA, keep_valid_polygons
from floodkit.session import materialize, prepare, spread
from floodkit.sources import layers as L
from floodkit.sources.tables import read_table

NATIONAL_SRID = 32632


def repaired_rows(df: DataFrame, geom: str = "geometry") -> DataFrame:
    """Rows with ``geom`` repaired by the zero-distance buffer; NULL and empty results dropped."""
    out = df.where(F.col(geom).isNotNull()).withColumn(geom, geo.once(geo.buffer0(geom)))
    return out.where(~geo.is_empty(geom))


def boxed(df: DataFrame, geom: str = "geometry") -> DataFrame:
    """``df`` with its envelope columns, computed once and checkpointed for reuse."""
    return materialize(with_bounds(df, geom))


def layer_rows(spark: SparkSession, root: str, layer_name: str, *cols: str) -> DataFrame:
    """Repaired rows of the layer called ``layer_name``, with its name as ``layer`` and ``srid``."""
    z = L.zones(spark, root, "geometry", *cols).where(F.col("layer_name") == layer_name)
    z = z.select("fid", F.col("layer_name").alias("layer"), F.col("layer_srid").alias("srid"), *cols, "geometry")
    return boxed(repaired_rows(spread(z)))


def _same_srid(*dfs: DataFrame) -> None:
    srids = set()
    for d in dfs:
        srids |= {r[0] for r in d.select("srid").distinct().collect()}
    if len(srids) > 1:
        raise ValueError("the layers use different coordinate systems")


def envelope_join(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of zones in the same layer whose closed envelopes meet (``fid_a < fid_b``)."""
    prepare(spark)
    z = read_table(spark, root, "hazard_zones").select("layer_id", "fid", "geometry")
    b = materialize(with_bounds(z.where(F.col("geometry").isNotNull()), "geometry").where(F.col("xmin").isNotNull()).drop("geometry"))
    pairs = box_pairs(
        b, b, keys=["layer_id"], left_id="fid", right_id="fid", cell=choose_cell_size(b), extra=F.col("l_id") < F.col("r_id")
    )
    return pairs.select("layer_id", F.col("l_id").alias("fid_a"), F.col("r_id").alias("fid_b"))


def intersects_join(
    spark: SparkSession, root: str, left_layer: str = "mosaico_MPH_2020", right_layer: str = "mosaico_HPH_2020"
) -> DataFrame:
    """Every pair of a left-layer zone and a right-layer zone that share a point."""
    prepare(spark)
    a = layer_rows(spark, root, left_layer)
    b = layer_rows(spark, root, right_layer)
    _same_srid(a, b)
    pairs = intersecting_pairs(a, b, keys=[])
    return pairs.select(
        F.col("l_id").alias("fid_a"), F.col("r_id").alias("fid_b"), F.lit(left_layer).alias("layer_a"), F.lit(right_layer).alias("layer_b")
    )


def count_overlapping_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per layer, ordered pairs of different zones that share a point (each pair counts twice)."""
    prepare(spark)
    z = boxed(repaired_rows(spread(read_table(spark, root, "hazard_zones").select("layer_id", "fid", "geometry"))))
    pairs = intersecting_pairs(z, z, keys=["layer_id"], extra=F.col("l_id") < F.col("r_id"))
    n = pairs.groupBy("layer_id").agg((F.count(F.lit(1)) * 2).alias("n_pairs"))
    return (
        z.select("layer_id")
        .distinct()
        .join(n, "layer_id", "left")
        .select("layer_id", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))
    )


def merged_layer_nodes(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Usable rows of the merged district layers: valid rp, repaired, polygonal, above the sliver limit."""
    prepare(spark)
    z = L.merged_layer_zones(spark, root, "geometry", *cols)
    z = z.select("fid", "layer_id", F.col("layer_adb").alias("adb"), "rp", *cols, "geometry")
    return keep_valid_polygons(spread(z), SLIVER_AREA).drop("area")


def adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Touch-or-overlap edges between usable zones of the same merged layer and rp."""
    nodes = merged_layer_nodes(spark, root)
    return touch_edges(nodes, ["layer_id", "rp"]).select("layer_id", "rp", "src", "dst")


def connected_components_query(spark: SparkSession, root: str) -> DataFrame:
    """Component (smallest reachable fid) of every usable zone of the merged layers."""
    nodes = merged_layer_nodes(spark, root)
    edges = touch_edges(nodes, ["layer_id", "rp"])
    comp = connected_components(nodes.select(F.col("fid").alias("id")), edges.select("src", "dst"), node="id")
    return nodes.select("fid", "layer_id", "rp").join(comp.withColumnRenamed("id", "fid"), "fid")


def union_by_group(spark: SparkSession, root: str) -> DataFrame:
    """One merged geometry per classified layer and cleaned rp, with one member's attributes."""
    prepare(spark)
    z = repaired_rows(L.classified_zones(spark, root, "geometry", "element_name").select("fid", "layer_id", "rp", "element_name", "geometry"))
    shapes = union_by_key(z, ["layer_id", "rp"], "geometry")
    rep = z.groupBy("layer_id", "rp").agg(
        F.min_by(F.struct("fid", "element_name"), F.col("fid")).alias("r"), F.count(F.lit(1)).alias("n_members")
    )
    return rep.join(shapes, ["layer_id", "rp"]).select(
        "layer_id",
        "rp",
        F.col("r.fid").alias("rep_fid"),
        F.col("r.element_name").alias("element_name"),
        "n_members",
        geo.area("geometry").alias("area"),
        "geometry",
    )


def dissolve_touching(spark: SparkSession, root: str) -> DataFrame:
    """Per merged layer and rp, one feature per group of touching zones (slivers removed first)."""
    nodes = merged_layer_nodes(spark, root, "element_name")
    d = dissolve(nodes, ["layer_id", "rp"], attrs=["element_name"])
    return d.select("fid", "layer_id", "rp", "element_name", "n_members", "area", "geometry")


def overlay_difference(
    spark: SparkSession, root: str, left_layer: str = "mosaico_MPH_2020", right_layer: str = "mosaico_HPH_2020"
) -> DataFrame:
    """Each left-layer zone minus the union of the right-layer zones it meets."""
    prepare(spark)
    a = layer_rows(spark, root, left_layer)
    b = layer_rows(spark, root, right_layer)
    _same_srid(a, b)
    d = subtract_partners(a, b)
    return d.select("fid", geo.area("geometry").alias("area"), geo.num_polygons("geometry").alias("n_parts"), "geometry")


def overlay_intersection(
    spark: SparkSession, root: str, left_layer: str = "mosaico_LPH_2020", right_layer: str = "mosaico_MPH_2020"
) -> DataFrame:
    """One row per pair of zones of two layers that overlap in positive area."""
    prepare(spark)
    a = layer_rows(spark, root, left_layer)
    b = layer_rows(spark, root, right_layer)
    _same_srid(a, b)
    i = intersect_pairs(a, b)
    return i.select(F.col("l_id").alias("fid_a"), F.col("r_id").alias("fid_b"), geo.area("geometry").alias("area"), "geometry")


def district_masks(spark: SparkSession, root: str, srid: int) -> DataFrame:
    """One mask per district: the union of its boundary rows, brought to ``srid``."""
    prepare(spark)
    d = read_table(spark, root, "district_bounds")
    t = d.select("adb", geo.transform("geometry", F.col("srid"), F.lit(int(srid))).alias("geometry"))
    return union_by_key(t, ["adb"], "geometry")


def national_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repaired zones of the three national mosaic layers with ``risk`` and ``layer``."""
    prepare(spark)
    z = L.national_zones(spark, root, "geometry").select(
        "fid", F.col("national_risk").alias("risk"), F.col("layer_name").alias("layer"), "geometry"
    )
    return repaired_rows(spread(z))


def clip_to_boundary(spark: SparkSession, root: str) -> DataFrame:
    """National zones cut to each district they share a point with."""
    z = boxed(national_rows(spark, root))
    masks = materialize(district_masks(spark, root, NATIONAL_SRID))
    c = clip_to_masks(z, masks, mask_key="adb", cell=choose_cell_size(z))
    return c.select(
        "fid", "adb", "layer", geo.geom_type("geometry").alias("geom_type"), geo.area("geometry").alias("area"), "geometry"
    )
