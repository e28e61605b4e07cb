"""Quality classifier: nearest labelled neighbours in a latent-semantic space.

Texts become weighted counts of hashed terms: their words, the shapes of their words
(capitals, digits, punctuation) and the phrases they repeat. A singular value decomposition of a bounded sample of
labelled texts gives the latent space. The sample's vectors go to every task; each
document is compared with all of them in blocks, and its nearest ones vote with their
similarity. Both classes have equally many votes, so the score does not lean to the
commoner one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus

TERMS = 2048
RANK = 48
PER_CLASS = 2000
NEIGHBOURS = 25
THRESHOLD = 0.3
FOLDS = 5
REPEAT_WEIGHT = 20
_PHRASE = re.compile(r"[.!?\n]\s*")
_RUNS = re.compile(r"([^\W\d_])[^\W\d_]*|\d+")


def _shape(word: str) -> str:
    """Pattern of a word: ``Word,`` gives ``Aa,``, ``WORD!!`` gives ``AA!!``."""
    kind = lambda m: "0" if not m[1] else "AA" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[1].isupper() else "a"
    return _RUNS.sub(kind, word)


class Terms:
    """Counts of hashed terms; remembers up to ``limit`` words."""

    def __init__(self, size: int = TERMS, limit: int = 200_000):
        self.size, self.limit, self.known = size, limit, {}

    def _places(self, word: str) -> tuple[int, int]:
        if len(self.known) >= self.limit:
            self.known.clear()
        half = self.size // 2 - 1  # the last place counts repeated phrases
        at = lambda term: zlib.crc32(term.encode("utf-8", "surrogatepass")) % half
        self.known[word] = places = (at(word.lower()), half + at(_shape(word)))
        return places

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: the root of each term's count."""
        out = np.zeros((len(texts), self.size), dtype=np.float32)
        for row, text in zip(out, texts):
            words = Counter((text or "").split())
            if words:
                places = np.array([self.known.get(w) or self._places(w) for w in words])
                n = np.fromiter(words.values(), dtype=np.float64, count=len(words))
                count = np.bincount(places[:, 0], n, self.size) + np.bincount(places[:, 1], n, self.size)
                phrases = [p for p in _PHRASE.split(text) if len(p) > 12]
                count[-1] = REPEAT_WEIGHT * (len(phrases) - len(set(phrases)))
                row += np.sqrt(count)
        return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """True for the documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, rank: int = RANK) -> dict[str, np.ndarray]:
    """Term weights, latent axes, and vectors and labels of the sample.

    The sample has up to ``per_class`` labelled documents of either class, drawn by a hash
    of their id outside the held-out fold. Its size does not depend on the corpus.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    pick = lambda q: known.where(F.col("quality") == q).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    sample = F.broadcast(pick(0).unionByName(pick(1)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for b in batches:
            x = terms.counts(b["text"].tolist())
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "x": [r.tobytes() for r in x]})

    rows = docs.select("doc_id", "text").join(sample, "doc_id").mapInPandas(count, "doc_id long, quality int, x binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["x"]))
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype=np.float32).reshape(len(rows), TERMS)
    weight = np.log((1 + len(rows)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = _unit(x * weight)
    # Randomized range finder: a few products instead of a full decomposition.
    axes = np.random.default_rng(7).standard_normal((TERMS, rank)).astype(np.float32)
    for _ in range(4):
        axes = np.linalg.qr(x.T @ (x @ axes))[0] if len(rows) else axes
    return {"weight": weight, "axes": axes, "near": _unit(x @ axes), "label": np.array([r["quality"] for r in rows], dtype=np.float32)}


def vote(x: np.ndarray, model: dict[str, np.ndarray], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of the votes for label 1 per row of term counts; 0.5 where nothing is alike."""
    label = model["label"]
    if not len(label):
        return np.full(len(x), 0.5)
    alike = np.maximum(_unit(_unit(x * model["weight"]) @ model["axes"]) @ model["near"].T, 0)
    k = min(neighbours, len(label))
    best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
    votes = np.take_along_axis(alike, best, axis=1) ** 4
    share = np.array([1 / max((label == 0).sum(), 1), 1 / max((label == 1).sum(), 1)])
    votes = votes * share[label[best].astype(int)]
    total = votes.sum(axis=1)
    return np.where(total > 0, (votes * label[best]).sum(axis=1) / np.where(total > 0, total, 1), 0.5)


def scored(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, score`` per row of ``docs`` (``doc_id, text``); only the text counts. Null texts are empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for texts in batches:
            blocks = [vote(terms.counts(texts.iloc[i : i + 256].tolist()), model) for i in range(0, len(texts), 256)]
            yield pd.Series(np.clip(np.concatenate(blocks), 0, 1) if blocks else [], dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the corpus's quality labels."""
    docs = read_corpus(spark, root)
    model = fit(docs, read_corpus(spark, root, "labels"))
    s = scored(docs, model)
    return s.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
