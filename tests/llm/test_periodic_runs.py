"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

from floodkit.llm import periodic_runs


def all_runs(w: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(w) // 2 + 1):
        i = q
        while i < len(w):
            start = i - q
            while i < len(w) and w[i] == w[i - q]:
                i += 1
            root = w[start : start + q]
            smaller = any(q % p == 0 and root == root[:p] * (q // p) for p in range(1, q))
            if i - start >= max(12, 2 * q) and not smaller:
                found.append((start, i - start, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    """Words from a small or larger vocabulary, most of them made to repeat from some place on."""
    n, size = rng.randrange(100), rng.choice([1, 2, 2, 3, 5, 30])
    w = [str(rng.randrange(size)) for _ in range(n)]
    if n and rng.random() < 0.7:
        a = rng.randrange(n)
        p = rng.randint(1, n - a)
        w = [w[i] if i < a else w[a + (i - a) % p] for i in range(n)]
        for _ in range(rng.randrange(3)):
            w[rng.randrange(n)] = "x"
    return w


def test_runs_equal_those_of_every_period():
    rng = random.Random(2)
    for _ in range(4000):
        w = made_up_words(rng)
        runs = all_runs(w)
        assert periodic_runs.find_runs(w) == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert periodic_runs.collapse(w, runs) == [x for i, x in enumerate(w) if i not in gone]


def test_words_may_come_in_portions():
    rng = random.Random(4)
    for _ in range(300):
        w, finder = made_up_words(rng), periodic_runs.RunFinder()
        at = 0
        while at < len(w):
            step = rng.randint(1, 9)
            finder.extend(w[at : at + step])
            at += step
        assert finder.close() == all_runs(w)


def test_report_of_odd_texts(spark):
    long = " ".join(["la"] * 30_000)
    texts = [(1, long), (2, None), (3, ""), (4, " \n"), (None, "a b " * 6 + "c"), (1, long)]
    rows = spark.createDataFrame([(*t, 1) for t in texts], "doc_id int, text string, runs int")
    got = [tuple(r) for r in periodic_runs.run_report(rows).collect()]

    def sha(s: str) -> str:
        return hashlib.sha256(s.encode()).hexdigest()

    first = (1, 1, 0, 30_000, 1, 30_000_000, sha("0,30000,1\n"), sha("la"))
    assert got[0] == got[5] == first
    assert all(r == (r[0], 0, None, None, None, None, sha(""), sha("")) for r in got[1:4])
    assert got[4] == (None, 1, 0, 12, 2, 6000, sha("0,12,2\n"), sha("a b c"))
    assert periodic_runs.run_report(rows.limit(0)).count() == 0
