"""Readers for the hazard-mapping input tables, always with an explicit schema.

Every reader takes the folder that holds the tables; nothing here names a
particular data location. Reading with a declared schema keeps column types
stable across deliveries and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYER_CATALOG = T.StructType(
    [
        T.StructField("layer_id", T.LongType()),
        T.StructField("container", T.StringType()),
        T.StructField("adb", T.StringType()),
        T.StructField("layer_name", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("last_change", T.TimestampType()),
    ]
)

HAZARD_ZONES = T.StructType(
    [
        T.StructField("fid", T.LongType()),
        T.StructField("layer_id", T.LongType()),
        T.StructField("source_fid", T.LongType()),
        T.StructField("competent_authority", T.StringType()),
        T.StructField("element_name", T.StringType()),
        T.StructField("source_of_flooding", T.StringType()),
        T.StructField("characteristic_of_flooding", T.StringType()),
        T.StructField("mechanism_of_flooding", T.StringType()),
        T.StructField("return_period", T.StringType()),
        T.StructField("return_period_num", T.DoubleType()),
        T.StructField("determination_method", T.StringType()),
        T.StructField("legenda", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ZONE_DELIVERIES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("layer_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("rp", T.IntegerType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

DISTRICT_BOUNDS = T.StructType(
    [
        T.StructField("boundary_id", T.LongType()),
        T.StructField("adb", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

RASTER_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("res_x", T.DoubleType()),
        T.StructField("res_y", T.DoubleType()),
        T.StructField("width", T.LongType()),
        T.StructField("height", T.LongType()),
        T.StructField("bands", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
        T.StructField("block_size", T.IntegerType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

DEPTH_BLOCKS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("bx", T.IntegerType()),
        T.StructField("by", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.FloatType())),
    ]
)

WARPED_FILES = T.StructType(
    [
        T.StructField("out_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

PUBLISH_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("env", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("dbname", T.StringType()),
        T.StructField("db_user", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("tile_size", T.StringType()),
    ]
)

SCHEMAS = {
    "layer_catalog": LAYER_CATALOG,
    "hazard_zones": HAZARD_ZONES,
    "zone_deliveries": ZONE_DELIVERIES,
    "district_bounds": DISTRICT_BOUNDS,
    "raster_files": RASTER_FILES,
    "depth_blocks": DEPTH_BLOCKS,
    "warped_files": WARPED_FILES,
    "publish_targets": PUBLISH_TARGETS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
