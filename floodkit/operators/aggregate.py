"""Geometry aggregation: bounded tree unions, union areas and connected components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.session import checkpoint_dir, materialize, spread

DEFAULT_FAN_IN = 32


def union_by_key(df: DataFrame, keys: list[str], geom: str = "geometry", fan_in: int = DEFAULT_FAN_IN) -> DataFrame:
    """Union the geometries of each key group into one polygonal geometry.

    Identical geometries are removed first (map-side, through partial aggregation),
    then the union runs as a tree: rows are spread over hash buckets so no task ever
    unions more than about ``fan_in`` inputs, and each level merges ``fan_in``
    buckets until one geometry per key is left. A key holding a third of all rows
    therefore costs ``log(n) / log(fan_in)`` shuffles instead of one giant task.
    Returns ``keys, geom``.
    """
    distinct = materialize(df.select(*keys, geom).where(F.col(geom).isNotNull()).dropDuplicates([*keys, geom]))
    biggest = distinct.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(biggest, 1)) / math.log(fan_in))) if biggest > 1 else 1
    buckets = fan_in ** (levels - 1)
    cur = distinct.withColumn("_bucket", F.pmod(F.xxhash64(F.col(geom)), F.lit(buckets)))
    for _ in range(levels):
        cur = spread(cur, *keys, "_bucket").groupBy(*keys, "_bucket").agg(geo.union_all(F.collect_list(geom)).alias(geom))
        cur = cur.withColumn("_bucket", F.floor(F.col("_bucket") / F.lit(fan_in)))
    return cur.drop("_bucket")


def union_area_by_key(
    df: DataFrame, keys: list[str], geom: str = "geometry", cell: float | None = None, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Area of the union of each key group's geometries, without building one geometry.

    Geometries are cut along a grid; the pieces in each ``(key, cell)`` are unioned
    with :func:`union_by_key` and their areas summed per key, so work per task stays
    bounded by the cell size and overlaps inside a group count once.
    Returns ``keys, area``.
    """
    from floodkit.operators.spatial_join import choose_cell_size, with_bounds

    base = with_bounds(df.select(*keys, geom).where(F.col(geom).isNotNull()), geom).where(F.col("xmin").isNotNull())
    if cell is None:
        base = materialize(base)
        cell = choose_cell_size(base, quantile=0.9, factor=4.0)
    c = F.lit(float(cell))
    # Recursive halving cuts each geometry into its cell pieces in one pass.
    pieces = base.select(*keys, F.explode(geo.grid_pieces(geom, c)).alias(geom))
    spread = max(8, df.sparkSession.sparkContext.defaultParallelism * 4)
    pieces = with_bounds(pieces.repartition(spread), geom).select(
        *keys,
        F.floor((F.col("xmin") + F.col("xmax")) / 2 / c).alias("_cx"),
        F.floor((F.col("ymin") + F.col("ymax")) / 2 / c).alias("_cy"),
        geom,
    )
    unioned = union_by_key(pieces, [*keys, "_cx", "_cy"], geom, fan_in)
    return unioned.groupBy(*keys).agg(F.sum(geo.area(geom)).alias("area"))


def _edge_checksum(edges: DataFrame):
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "id", max_rounds: int = 200
) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Large-star / small-star rounds (Kiveris et al., 2014) over an edge DataFrame:
    each round is a few joins and ``min`` aggregations, the number of rounds grows
    with the logarithm of the component diameter, and the edge table is
    checkpointed each round so lineage stays short. ``nodes`` has column ``node``;
    ``edges`` has ``src, dst``. Nodes without edges label themselves.
    Returns ``node, component``.
    """
    checkpoint_dir(nodes.sparkSession)
    cur = (
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    cur = cur.checkpoint()
    prev = _edge_checksum(cur)
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of u to the smallest node around u.
        both = cur.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
            cur.select(F.col("dst").alias("u"), F.col("src").alias("v"))
        )
        mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(mins, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        )
        large = large.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).where(
            F.col("src") != F.col("dst")
        ).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        down = large.select(F.col("dst").alias("u"), F.col("src").alias("v"))
        smin = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(smin, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            smin.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
        nxt = (
            small.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
            .checkpoint()
        )
        now = _edge_checksum(nxt)
        cur = nxt
        if now == prev:
            break
        prev = now
    else:
        raise RuntimeError("connected components did not converge")
    labels = cur.groupBy(F.col("dst").alias("_n")).agg(F.min("src").alias("_root"))
    return (
        nodes.select(F.col(node))
        .distinct()
        .join(labels, F.col(node) == F.col("_n"), "left")
        .select(F.col(node), F.coalesce("_root", F.col(node)).alias("component"))
    )
