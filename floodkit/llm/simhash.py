"""Near-duplicate detection by SimHash with bit-sliced comparison.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.
Texts whose fingerprints differ in few bits are linked, and linked texts form groups.

Equal fingerprints are compared once. Two fingerprints within the radius agree on at
least one of ``radius + 1`` bands of bits, so each fingerprint is dealt into one block
per band by the band's value. The number of bits a block key uses follows the number of
fingerprints, so blocks hold about ``BLOCK`` fingerprints at any size of corpus and no
link is lost. A block that is much larger is cut into parts, each pair of parts compared
on its own. Inside a block the fingerprints lie as bit planes: one word holds the same
bit of 64 fingerprints, and carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus, row_keys, stored
from floodkit.operators.aggregate import connected_components

SHINGLE = 4
RADIUS = 4
BLOCK = 2048
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words of ``text``; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], HASH_SEED) for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1 :])], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, doc_key, text_key, fingerprint`` per row of ``docs`` (``doc_id, text``)."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), of("text").alias("fingerprint"))


def band_masks(n: int, radius: int = RADIUS, block: int = BLOCK) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree under one of them.

    Masks select enough bits to spread ``n`` fingerprints over blocks of about ``block``.
    When single bands get too narrow for that, fingerprints are cut into more bands and
    a mask joins several: with ``radius + k`` bands at least ``k`` agree.
    """
    need = max(0, round(np.log2(max(n, 1) / block)))
    for k in range(1, 64 - radius):
        bands = radius + k
        width = 64 // bands
        if k * width >= need or (bands + 1) * 2 > 64:
            break
    use = min(width, -(-need // k))
    band = lambda i: ((1 << use) - 1) << (i * width)
    return [sum(band(i) for i in chosen) for chosen in combinations(range(bands), k)]


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int = RADIUS, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` with at most ``radius`` differing bits between ``a[i]`` and ``b[j]``, in batches."""
    pad = -len(b) % 64
    bits = np.unpackbits(np.ascontiguousarray(b, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, pad), (0, 0))), axis=0, bitorder="little").T).view("<u8")
    full = np.uint64(2**64 - 1)
    depth = max(1, int(radius).bit_length())
    head = 2**depth - 1 - radius  # counters start here, so they overflow at radius + 1
    for at in range(0, len(a), rows):
        own = a[at : at + rows]
        alive = np.arange(len(own))
        over = np.zeros((len(own), planes.shape[1]), dtype=np.uint64)
        over[:, -1] |= full << np.uint64(64 - pad) if pad else np.uint64(0)
        count = [np.full(over.shape, full if head >> d & 1 else 0, dtype=np.uint64) for d in range(depth)]
        for k in range(64):
            carry = planes[k] ^ np.where(own >> np.uint64(k) & np.uint64(1), full, np.uint64(0))[:, None]
            for c in count:
                c ^= carry
                carry &= ~c  # both were set: the sum bit is 0 and the carry goes on
            over |= carry
            if k >= 15 and k % 8 == 7:
                near = (over != full).any(axis=1)
                if not near.any():
                    alive = alive[:0]
                    break
                if near.mean() < 0.7:
                    own, alive, over, count = own[near], alive[near], over[near], [c[near] for c in count]
        if len(alive):
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
            yield alive[i] + at, j


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest member per component after linking ``i`` and ``j`` pairwise."""
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def links(fingerprints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """``src, dst``: enough pairs of the distinct ``fingerprint`` values to connect all that lie within ``radius``."""
    n = fingerprints.count()
    bands = [F.struct(F.lit(t).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).astype(np.int64)))).alias("key")) for t, m in enumerate(band_masks(n, radius, block))]
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*bands)).alias("b")).select("fingerprint", "b.*")
    large = dealt.groupBy("band", "key").count().where(F.col("count") > 2 * block)
    large = large.select("band", "key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    dealt = dealt.join(large, ["band", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("band", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "fingerprint")

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fingerprint")
        f, part = rows["fingerprint"].to_numpy(), rows["part"].to_numpy()
        p, q = rows["p"].iat[0], rows["q"].iat[0]
        left, right = np.flatnonzero(part == p), np.flatnonzero(part == q)
        root = np.arange(len(f))
        u = f.view(np.uint64)
        for i, j in near_pairs(u[left], u[right], radius):
            root = _merge(root, left[i], right[j])
        moved = np.flatnonzero(root != np.arange(len(f)))
        return pd.DataFrame({"src": f[moved], "dst": f[root[moved]]})

    return dealt.groupBy("band", "key", "p", "q").applyInPandas(connect, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, doc_key, text_key, fingerprint, first`` per row of ``docs`` (``doc_id, text``).

    ``first`` is the ``(doc_key, text_key)`` of the group's first document: that with the
    smallest id, null ids last. Texts without words share fingerprint 0 and are linked
    like any other. Rows equal in id and text count as one document.
    """
    rows = stored(with_fingerprints(docs, shingle))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(F.struct("doc_key", "text_key")).alias("first")))
    edges = stored(links(distinct.select("fingerprint"), radius))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    labels = connected_components(ends, edges).select(F.col("id").alias("fingerprint"), "component")
    labels = stored(distinct.join(labels, "fingerprint").select("fingerprint", "component", "first"))
    firsts = labels.groupBy("component").agg(F.min("first").alias("group_first"))
    groups = labels.join(firsts, "component").select("fingerprint", "group_first")
    groups = distinct.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return rows.join(groups, "fingerprint").select("doc_id", "doc_key", "text_key", "fingerprint", "first")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document of the corpus; a group is named by its smallest id."""
    g = near_duplicates(read_corpus(spark, root))
    component = F.when(F.col("first.doc_key") < 2**63 - 1, F.col("first.doc_key"))
    return g.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
