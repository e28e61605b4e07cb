"""Shared pieces: table readers, word rules, row identity and stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.session import checkpoint_dir

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"


def read_corpus(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """Table ``table`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the shared checkpoint folder and read it back.

    For intermediate results that several later steps read. The files are shared by
    all executors, so losing one costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A plain column expression would be evaluated again for every element inside a
    lambda; a one-element ``transform`` binds it to a variable instead.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """White-space separated words of ``text`` as an array; empty for null or blank text."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, BLANK_RUN)),
    )


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two non-null columns that tell documents apart even where ids are null or repeated.

    Rows equal in both id and text count as one document. ``doc_key`` orders like the
    id, with null ids last.
    """
    return [
        F.coalesce(doc_id.cast("long"), F.lit(2**63 - 1)).alias("doc_key"),
        F.xxhash64(text).alias("text_key"),
    ]


def rows_with(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``row`` (all columns of ``docs`` as one struct) with its keys, joined with ``keys`` on them.

    Nesting the row keeps its column names apart from those that an operator adds.
    """
    rows = docs.select(F.struct("*").alias("row"), *row_keys(F.col("doc_id"), F.col("text")))
    return rows.join(keys, ["doc_key", "text_key"], how)


def crowd_parts(left: DataFrame, right: DataFrame, key: str, spread: Column, crowd: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """``left`` and ``right`` with a column ``part``, ready to be joined on ``key`` and ``part``.

    A value of ``key`` that more than ``crowd`` rows of ``left`` share would bring them all
    to one task. They are dealt over parts by the hash of ``spread``, and each part gets
    the value's rows of ``right``. At most a thousand values can count as crowded, whatever
    the size of the input, so their list is broadcast. Both tables are read more than once.
    """
    crowd = max(crowd, left.count() // 1000)
    crowded = left.groupBy(key).count().where(F.col("count") > crowd)
    crowded = F.broadcast(stored(crowded.select(key, F.ceil(F.col("count") / crowd).cast("int").alias("parts"))))
    parts = F.coalesce("parts", F.lit(1))
    left = left.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("parts")
    right = right.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return left, right
