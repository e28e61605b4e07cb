"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: reject broken and outlying documents,
keep one of each group of near-duplicates, cut passages that an earlier document holds,
mix the sources to their target weights, and pack the result into sequences. Every stage
takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last return the
columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus, rows_with, stored
from floodkit.llm.mixing import mixed
from floodkit.llm.packing import TOKENIZER, packed
from floodkit.llm.quality_rules import judged
from floodkit.llm.simhash import near_duplicates
from floodkit.llm.substring_dedup import without_repeats


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = judged(docs).where(~F.col("kept")).select("doc_key", "text_key").distinct()
    return rows_with(docs, rejected, "left_anti").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; of repeated rows, one."""
    g = near_duplicates(docs)
    first = g.where((F.col("doc_key") == F.col("first.doc_key")) & (F.col("text_key") == F.col("first.text_key")))
    kept = rows_with(docs, first.select("doc_key", "text_key").distinct())
    return kept.dropDuplicates(["doc_key", "text_key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    d = without_repeats(docs)
    return d.where((F.col("sentences_cut") == 0) | F.col("row.text").rlike("[^ \\t-\\r]")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, up to three times."""
    taken = mixed(docs).where("copies > 0").select("doc_key", "text_key", "copies").dropDuplicates(["doc_key", "text_key"])
    rows = rows_with(docs, taken, "inner")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
