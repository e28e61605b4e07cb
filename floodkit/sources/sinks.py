"""Writers for feature and tile datasets.

Jobs write Parquet, one folder per group (layer, district, class, chunk) through
``partitionBy``, so every group is a dataset of its own and the folder as a whole
is the stacked result. Writes replace what was there: a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    Rows of a folder are brought together first, so it gets few files; Spark splits
    folders that are too large for one task. ``sort_by`` orders the rows of each file.

    With ``dynamic`` only the partitions present in ``df`` are replaced and the
    others are left alone.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *(sort_by or []))
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_dataset(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a dataset written by :func:`write_dataset` with the columns and types of ``like``."""
    back = spark.read.schema(like.schema).parquet(path)
    return back.select(*like.columns)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written rows, so later steps do not recompute it."""
    write_dataset(df, path, partition_by)
    return read_dataset(df.sparkSession, path, df)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any cluster file system works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
