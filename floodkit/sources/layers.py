"""Zone rows joined to the metadata of the layer they were delivered in.

Every vector job starts here: a zone row is only meaningful together with its
layer's CRS, district and class. The catalog holds one row per delivered layer,
so the join is planned as a broadcast only when Spark's size estimate of the
catalog is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.functions import attributes as A
from floodkit.sources.tables import read_table


def layers(spark: SparkSession, root: str) -> DataFrame:
    """The layer catalog with derived class columns.

    ``risk`` is the class for the national mosaic layers and otherwise the class
    from the name marker; ``name_risk`` is the marker class only (NULL for the
    national layers); ``is_national``, ``is_merged`` and ``declares_rp`` flag the
    layer kinds the jobs treat differently.
    """
    cat = read_table(spark, root, "layer_catalog")
    return cat.select(
        "layer_id",
        "container",
        F.col("adb").alias("layer_adb"),
        "layer_name",
        F.col("srid").alias("layer_srid"),
        "file_format",
        "fields",
        A.class_from_layer_name("layer_name").alias("name_risk"),
        A.national_class("layer_name").alias("national_risk"),
        A.is_merged_layer("layer_name").alias("is_merged"),
        A.declares_return_period("fields", "file_format").alias("declares_rp"),
    ).withColumn("risk", F.coalesce("national_risk", "name_risk"))


def zones(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Zone rows (all columns, or ``cols``) with their layer's metadata.

    Rows whose layer is missing from the catalog are dropped by the inner join.
    """
    z = read_table(spark, root, "hazard_zones")
    if cols:
        z = z.select("fid", "layer_id", *[c for c in cols if c not in ("fid", "layer_id")])
    return z.join(layers(spark, root), "layer_id")


def national_zones(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Zones of the three national mosaic layers, with ``risk`` H, M or L."""
    return zones(spark, root, *cols).where(F.col("national_risk").isNotNull())


def classified_zones(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Zones of layers that carry a class marker in their name, with a cleaned ``rp``.

    ``rp`` follows the cleaning rule of :func:`floodkit.functions.attributes.clean_return_period`;
    a layer that declares no return-period field gets its class default.
    """
    z = zones(spark, root, "return_period", "return_period_num", *cols).where(F.col("name_risk").isNotNull())
    parsed = A.parse_return_period("return_period", "return_period_num")
    return z.withColumn("risk", F.col("name_risk")).withColumn(
        "rp", A.clean_return_period(parsed, "risk", F.col("declares_rp"))
    )


def merged_layer_zones(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Zones of the per-district merged layers, whose rows carry their own return period.

    ``rp`` is ``return_period_num``; rows where it is NULL, NaN, not positive or a
    sentinel are dropped, as they cannot be placed in a return-period group.
    """
    z = zones(spark, root, "return_period_num", *cols).where(F.col("is_merged"))
    v = F.col("return_period_num")
    usable = v.isNotNull() & ~F.isnan(v) & (v > 0) & ~v.isin(9999.0, 7777.0)
    return z.where(usable).withColumn("rp", v)
