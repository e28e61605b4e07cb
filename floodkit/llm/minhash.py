"""Near-duplicate detection by MinHash with sequential Bayesian verification.

Two texts are linked when their sets of word shingles overlap enough (Jaccard similarity),
and linked texts form groups. Texts with equal sets are compared once.

Each set gets a signature of minimum hashes. Cut into bands, it puts sets that are alike
into common buckets. Signatures of candidates are then compared batch by batch. After each
batch, the matches so far give the posterior distribution of the similarity, and a pair is
dropped as soon as it would reach the threshold with less than the chosen miss
probability. What survives is verified on the full sets.

Candidates are taken in two steps, so that a group of many copies never turns into rows for all
of its pairs. First, each set is compared with the first of its bucket, which joins most
groups whole. Buckets that still hold several groups are then compared inside tasks, each
pair in one bucket only and never within a group, and give only the links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import crowd_parts, read_corpus, row_keys, stored
from floodkit.operators.aggregate import connected_components

SHINGLE = 3
# Two sets are linked from this many hundredths of similarity on.
PERCENT = 85
# At 85 % similarity, a pair shares no band with a probability under one in a million.
BANDS, ROWS = 36, 7
BATCH = 36
MISS = 1e-5
# Shingles of one bucket compared in one piece; larger buckets are cut into parts.
BLOCK = 500_000
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


_WORD_HASHES = _WordHashes()
_LEAST: dict[tuple[int, int, float], int] = {}


def shingle_set(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``text``; empty without words.

    Words are lower-cased (A-Z). A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    of = _WORD_HASHES
    h = np.array([of[w] for w in words], dtype=np.uint64)
    k = min(shingle, len(h))
    n = len(h) - k + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        mixed += h[i : i + n] * _WORD_FACTORS[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _WORD_FACTORS[-1]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of ``hashes`` under each of ``BANDS * ROWS`` permutations."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (_FACTORS * low[i : i + 2048]).min(axis=1), out=least)
    return least


def least_matches(seen: int, percent: int, miss: float) -> int:
    """Matches among ``seen`` hashes below which a pair is dropped.

    With ``m`` matches and all similarities equally likely beforehand, the similarity
    exceeds ``t`` with the probability of at most ``m`` hits in ``seen + 1`` draws of chance ``t``.
    """
    if (seen, percent, miss) in _LEAST:
        return _LEAST[seen, percent, miss]
    t, below = percent / 100, 0.0
    for m in range(seen + 1):
        below += comb(seen + 1, m) * t**m * (1 - t) ** (seen + 1 - m)
        if below >= miss:
            break
    _LEAST[seen, percent, miss] = m
    return m


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT, miss: float = MISS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the row pairs of signatures ``a`` and ``b`` that survive every batch, and their matches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int32)
    for at in range(0, a.shape[1], BATCH):
        matches += (a[alive, at : at + BATCH] == b[alive, at : at + BATCH]).sum(axis=1, dtype=np.int32)
        near = matches >= least_matches(min(at + BATCH, a.shape[1]), percent, miss)
        alive, matches = alive[near], matches[near]
    return alive, matches


def with_signatures(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, doc_key, text_key, n_shingles, id, signature, bands`` per row of ``docs`` (``doc_id, text``).

    ``id`` names the text's set of shingles; it is null for texts without words. The
    signature keeps one byte of each minimum.
    """

    @F.pandas_udf("n_shingles long, id long, signature binary, bands array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                s = shingle_set(t, shingle)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                least = signature(s)
                bands = (least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                name = np.int64(np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64))
                rows.append((len(s), name, (least >> np.uint32(24)).astype(np.uint8).tobytes(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "id", "signature", "bands"]).astype({"id": "Int64"})

    return docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), of("text").alias("s")).select("doc_id", "doc_key", "text_key", "s.*")


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (``src, dst``) with ``column`` of both ends as ``a`` and ``b``."""
    ends = sets.select("id", column)
    left, right = crowd_parts(pairs, ends.select(F.col("id").alias("dst"), F.col(column).alias("b")), "dst", F.col("src"))
    return left.join(right, ["dst", "part"]).drop("part").join(ends.select(F.col("id").alias("src"), F.col(column).alias("a")), "src")


def _surviving(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Those ``pairs`` whose signatures survive the sequential comparison."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        kept = np.zeros(len(a), dtype=bool)
        if len(a):
            x, y = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(len(s), -1) for s in (a, b))
            kept[similar(x, y, percent, miss)[0]] = True
        return pd.Series(kept)

    return _with_both(pairs, sets, "signature").where(near("a", "b")).select("src", "dst")


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` whose full sets are similar enough."""
    both = F.size(F.array_intersect("a", "b"))
    d = _with_both(pairs, full, "shingles").select("src", "dst", (F.size("a") + F.size("b")).alias("all"), both.alias("both"))
    return d.where(100 * F.col("both") >= percent * (F.col("all") - F.col("both"))).select("src", "dst")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """``bucket, id, first`` for the buckets that hold several sets; of buckets with the same members, one."""
    dealt = sets.select("id", F.explode("bands").alias("bucket"))
    members = F.sum(F.xxhash64("id").cast("decimal(20,0)"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first"), members.alias("members")).where("n > 1")
    shared = shared.groupBy("n", "first", "members").agg(F.min("bucket").alias("bucket"))
    return dealt.join(shared.select("bucket", "first"), "bucket")


def _shared_shingles(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of the sorted set ``one`` each of the ``others`` holds."""
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    return np.add.reduceat(one[at] == values, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _joining_links(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """``src, dst``: links between sets of different groups in the same bucket, enough to join the groups.

    ``members`` has ``bucket, id, group, signature, bands, shingles``.
    """
    size = members.groupBy("bucket").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("parts"))
    d = members.join(size, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    d = d.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    d = d.select("bucket", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "id", "group", "signature", "bands", "shingles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "p", "q", "id"])
        block = rows[["bucket", "p", "q"]].to_numpy()
        cuts = np.flatnonzero((block[1:] != block[:-1]).any(axis=1)) + 1
        ids, group, part, sets = (rows[c].to_numpy() for c in ("id", "group", "part", "shingles"))
        group = group.copy()
        bands = np.stack(rows["bands"])
        signs = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows), -1)
        found = []
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            bucket, p, q = block[start]
            for i in range(start, end - 1):
                # Each set against the later ones of the other part, or of its own where the parts are the same.
                others = np.flatnonzero((group[i + 1 : end] != group[i]) & ((part[i + 1 : end] != part[i]) | (p == q))) + i + 1
                others = others[similar(np.broadcast_to(signs[i], (len(others), signs.shape[1])), signs[others], percent, miss)[0]]
                # A pair that shares several buckets is left to the smallest.
                shared = np.where(bands[others] == bands[i], bands[i], np.iinfo(np.int64).max)
                others = others[shared.min(axis=1) == bucket]
                if not len(others):
                    continue
                both = _shared_shingles(sets[i], [sets[j] for j in others])
                union = len(sets[i]) + np.array([len(sets[j]) for j in others]) - both
                for j in others[100 * both >= percent * union]:
                    if group[j] != group[i]:
                        found.append((ids[i], ids[j]))
                        group[start:end][group[start:end] == group[j]] = group[i]
        return pd.DataFrame(found, columns=["src", "dst"])

    # Many small blocks share a call, which gets about as many shingles as a large one.
    calls = members.agg(F.ceil(F.sum(F.size("shingles")) / BLOCK)).first()[0] or 1
    return d.groupBy(F.pmod(F.xxhash64("bucket", "p", "q"), F.lit(calls))).applyInPandas(compare, "src long, dst long")


def links(docs: DataFrame, rows: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``src, dst``: enough pairs of similar sets to connect each group of them.

    ``rows`` is the result of :func:`with_signatures` for ``docs``.
    """
    sets = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("doc_key", "text_key")).alias("at"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands"))
    sets = stored(sets)
    buckets = stored(_shared_buckets(sets))
    near = buckets.where(F.col("id") != F.col("first")).select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct()

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([np.sort(shingle_set(t, shingle).view(np.int64)) for t in texts])

    candidates = sets.join(buckets.select("id").distinct(), "id").select("id", "at.*")
    texts = docs.select(*row_keys(F.col("doc_id"), F.col("text")), "text").join(candidates, ["doc_key", "text_key"]).dropDuplicates(["id"])
    full = stored(texts.select("id", hashes("text").alias("shingles")))

    found = stored(_verified(stored(_surviving(stored(near), sets, percent, miss)), full, percent))
    groups = connected_components(found.select(F.explode(F.array("src", "dst")).alias("id")), found)
    left = buckets.select("bucket", "id").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    mixed = left.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = left.join(mixed.select("bucket"), "bucket").join(sets.select("id", "signature", "bands"), "id").join(full, "id")
    return stored(found.unionAll(_joining_links(stored(left), percent, miss)))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """``doc_id, doc_key, text_key, n_shingles, first`` per row of ``docs`` (``doc_id, text``).

    ``first`` is the ``(doc_key, text_key)`` of the group's first document: that with the
    smallest id, null ids last. Null, empty and blank texts have no shingles and are linked
    with nothing. Rows equal in id and text count as one document.
    """
    rows = stored(with_signatures(docs, shingle))
    found = links(docs, rows, shingle, percent, miss)
    me = F.struct("doc_key", "text_key")
    firsts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(me).alias("set_first"))
    groups = connected_components(found.select(F.explode(F.array("src", "dst")).alias("id")), found)
    named = firsts.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = stored(named)
    leaders = named.groupBy("component").agg(F.min("set_first").alias("first"))
    named = named.join(leaders, "component").select("id", "first")
    left, right = crowd_parts(rows.drop("signature", "bands"), named, "id", me)
    d = left.join(right, ["id", "part"], "left")
    return d.select("doc_id", "doc_key", "text_key", "n_shingles", F.coalesce("first", me).alias("first"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Size, group and whether to keep it of every document of the corpus; a group keeps its smallest id."""
    g = near_duplicates(read_corpus(spark, root))
    component = F.when(F.col("first.doc_key") < 2**63 - 1, F.col("first.doc_key"))
    return g.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
