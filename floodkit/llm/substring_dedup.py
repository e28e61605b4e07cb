"""Substring dedup: remove passages that an earlier document already holds.

A text is cut into sentences. Every run of ``RUN`` consecutive sentences is hashed, and
runs are matched across the corpus. Where a run occurs more than once, its first
occurrence (smallest document id, then position) stays and the sentences under every
other one are removed, provided they form a stretch of at least ``MIN_WORDS`` words:
stock phrases of a line or two stay. Long sentences are cut where only the words nearby decide, so a
passage is cut the same way wherever it stands, and any 50 words in a row that repeat hold a whole run.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus, stored

RUN = 3
MIN_WORDS = 25
LONG = 12
NEAR = 8
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*\s*|[.!?\n]+\s*")
_WORD = re.compile(r"\s*\S+\s*")


def _cut_points(words: list[str], near: int = NEAR) -> list[int]:
    """Positions of the words that have the lowest checksum of some ``near`` neighbouring words, the last of equals."""
    h = [zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    low, found = 0, []
    for i, x in enumerate(h):
        if x <= h[low]:
            low = i
        elif i - low >= near:
            low = min(range(i, i - near, -1), key=h.__getitem__)
        if i >= near - 1 and (not found or found[-1] != low):
            found.append(low)
    return found


def sentences(text: str) -> list[str]:
    """Sentences of ``text`` with the white space after them; joined they give the text back.

    Sentences of more than ``LONG`` words are cut further, at least once in ``NEAR`` words.
    Pieces without a word are added to the sentence before.
    """
    out: list[str] = []
    for piece in _SENTENCE.findall(text):
        words = piece.split()
        if not words and out:
            out[-1] += piece
        elif len(words) <= LONG:
            out.append(piece)
        else:
            ends = [m.end() for m in _WORD.finditer(piece)]
            edges = [0, *(ends[i] for i in _cut_points(words)), len(piece)]
            out += [piece[a:b] for a, b in zip(edges, edges[1:]) if a < b]
    return out


def run_hashes(text: str, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Position and 64-bit hash of each run of ``run`` sentences."""
    pieces = [" ".join(s.split()) for s in sentences(text)]
    n = len(pieces) - run + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in pieces], dtype=np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(run):
        h = (h ^ one[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return np.arange(n), h.view(np.int64)


def _keys(docs: DataFrame) -> list[Column]:
    """Order by id; rows without one come last, each text a document of its own."""
    late = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    return [F.coalesce(F.col("doc_id").cast("long"), late).alias("doc_key"), F.xxhash64("text").alias("text_key")]


def spans(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``h, doc_key, text_key, at, again`` per hashed run; ``again`` if the text held it before."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), 500):
                part = b.iloc[start : start + 500]
                found = [run_hashes(t or "", run) for t in part["text"]]
                n = [len(at) for at, _ in found]
                out = pd.DataFrame(
                    {
                        "h": np.concatenate([h for _, h in found]),
                        "doc_key": np.repeat(part["doc_key"].to_numpy(), n),
                        "text_key": np.repeat(part["text_key"].to_numpy(), n),
                        "at": np.concatenate([at for at, _ in found]).astype(np.int32),
                    }
                )
                row = np.repeat(np.arange(len(part)), n)
                yield out.assign(again=pd.DataFrame({"row": row, "h": out["h"]}).duplicated().to_numpy())

    return docs.select(*_keys(docs), "text").mapInPandas(hashed, "h long, doc_key long, text_key long, at int, again boolean")


def repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``doc_key, text_key, cuts``: where in each document repeated runs start that are not the first."""
    s = stored(spans(docs, run))
    # Counted before the shuffle, so a passage that a third of the corpus holds is one row per task.
    seen = s.where(~F.col("again")).groupBy("h").agg(F.count(F.lit(1)).alias("n"), F.min("doc_key").alias("first"))
    seen = seen.where("n > 1").select("h", "first")
    later = s.where(~F.col("again")).join(seen, "h").where(F.col("doc_key") != F.col("first"))
    hit = later.select("doc_key", "text_key", "at").unionByName(s.where("again").select("doc_key", "text_key", "at"))
    return hit.groupBy("doc_key", "text_key").agg(F.collect_set("at").alias("cuts"))


def cut_text(text: str, cuts: list[int], run: int = RUN, min_words: int = MIN_WORDS) -> tuple[str, int]:
    """``text`` without the long stretches under the runs that start at ``cuts``, and how many sentences went."""
    parts = sentences(text)
    covered = np.zeros(len(parts) + 1, dtype=bool)
    for k in range(run):
        covered[np.asarray(cuts, dtype=np.int64) + k] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered]).astype(np.int8)))
    dropped = 0
    for start, end in zip(edges[::2], edges[1::2]):
        if sum(len(p.split()) for p in parts[start:end]) >= min_words:
            parts[start:end] = [""] * (end - start)
            dropped += int(end - start)
    return "".join(parts), dropped


def without_repeats(docs: DataFrame, run: int = RUN, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` (``doc_id, text``) with repeated passages cut out of ``text``.

    Returns the row as column ``row`` beside ``sentences_cut``. A column ``n_chars`` is
    counted anew for changed texts. Null and empty texts stay as they are. Rows that share an id
    are one document: what only they repeat stays.
    """

    @F.pandas_udf("struct<text:string,cut:int>")
    def cut_out(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, cuts in batches:
            new = [(t, 0) if t is None or c is None else cut_text(t, c, run, min_words) for t, c in zip(texts, cuts)]
            yield pd.DataFrame(new, columns=["text", "cut"])

    cuts = repeated_runs(docs, run).select(F.col("doc_key").alias("k1"), F.col("text_key").alias("k2"), "cuts")
    rows = docs.select(F.struct("*").alias("row"), "text", *_keys(docs))
    rows = rows.join(cuts, (F.col("doc_key") == F.col("k1")) & (F.col("text_key") == F.col("k2")), "left")
    rows = rows.select("row", cut_out("text", "cuts").alias("new"))
    row = F.col("row").withField("text", F.col("new.text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        row = row.withField("n_chars", F.when(F.col("new.cut") > 0, F.length("new.text").cast(kind)).otherwise(F.col("row.n_chars")))
    return rows.select(row.alias("row"), F.col("new.cut").alias("sentences_cut"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus without the passages that an earlier one holds."""
    return without_repeats(read_corpus(spark, root)).select("row.doc_id", "row.text", "row.n_chars", "sentences_cut")
