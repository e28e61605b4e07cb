"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from floodkit.llm import common, spelling

SCHEMA = "word string, node string, edits int"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("crowd", [50_000, 10])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, crowd):
    parts = common.crowd_parts
    monkeypatch.setattr(spelling, "crowd_parts", lambda *a: parts(*a, crowd))
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 10))): rng.choice([1, 4, 5, 6, 25, 26, 130, 700]) for _ in range(400)}
    words |= {"a" * n: 5**k for k, n in enumerate((6, 7, 8, 9, 10), 1)} | {"z" * 3000: 5, "y" + "z" * 2999: 30}
    rows = [(w, "clash", 1) for w, n in words.items() for _ in range(n)] + [(None, None, None), ("", "", 0)]
    rng.shuffle(rows)
    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    want = variants({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})
    assert {r.word: tuple(r)[1:] for r in got} == want


def test_words_are_runs_of_letters(spark):
    texts = [(1, "Größe ÉTÉ don't x2y"), (2, None), (3, " 12 "), (4, "")]
    got = spelling.corpus_words(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert Counter(r.word for r in got) == Counter(["größe", "ÉtÉ", "don", "t", "x", "y"])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
