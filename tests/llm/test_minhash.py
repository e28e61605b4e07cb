"""MinHash near-duplicates against comparing all pairs of full sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from floodkit.llm import minhash

SCHEMA = "doc_id long, text string, id long, signature string, bands int"


def made_up_texts(n: int) -> list[str | None]:
    """Texts in families: copies of one original with a few words replaced, so that similarities lie around the threshold."""
    rng = random.Random(5)

    def word() -> str:
        return f"w{rng.randrange(4000)}"

    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "TWO\twords", "a b c", "a b  c"]
    while len(texts) < n:
        base = [word() for _ in range(rng.randrange(20, 160))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def shingles(text: str | None) -> frozenset:
    w = (text or "").lower().split()
    return frozenset([tuple(w[i : i + 3]) for i in range(len(w) - 2)] or ([tuple(w)] if w else []))


def grouped(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each text, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("block", [minhash.BLOCK, 300])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = dict(enumerate(made_up_texts(300)))
    rows = [(i, t, 1, "clash", None) for i, t in texts.items()]
    got = minhash.near_duplicates(spark.createDataFrame(rows + rows[20:40], SCHEMA)).collect()
    assert len(got) == len(rows) + 20
    assert {r.doc_id: (r.n_shingles, r.first.doc_key) for r in got} == grouped(texts)


def test_no_rows_and_missing_ids(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    d = spark.createDataFrame([(None, "a b c d", 0, "", 0), (None, "x y z", 0, "", 0), (4, "a b c d", 0, "", 0)], SCHEMA)
    assert sorted(r.first.doc_key for r in minhash.near_duplicates(d).collect()) == [4, 4, 2**63 - 1]


def test_pairs_are_dropped_early_only_if_they_are_unlikely():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 256, (20_000, 252), dtype=np.uint8)
    alike = np.where(rng.random(a.shape) < 0.85, a, a + np.uint8(1))
    unlike = np.where(rng.random(a.shape) < 0.6, a, a + np.uint8(1))
    assert len(minhash.similar(a, alike)[0]) > 0.999 * len(a)
    assert len(minhash.similar(a, unlike)[0]) < 0.001 * len(a)
