"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words that repeats with some smallest period at least twice and
cannot be made longer on either side. Two equal halves side by side, a square, are the
start of every run.

Words arrive one at a time. Whenever a block of 2, 4, 8, ... words is complete, a catcher
remembers its content. Each new word compares the text's current end with the catchers, the
small ones first: a larger block can only match where its last half does. A match ``q``
words back makes ``q`` a period under watch, and each further word either goes on matching
``q`` words back or ends the run. Periods from ``2b`` up to ``4b`` are left to blocks of
``b`` words, because a square of such a period always holds a whole block. Every word costs
a few steps at most per block size, whatever the text repeats.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import read_corpus

MIN_LENGTH = 12
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PRIME, BASE = (1 << 61) - 1, 1_000_003
RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string, n_words long"


# BASE to the power of each block size 1, 2, 4, ...
POWERS = [pow(BASE, 1 << k, PRIME) for k in range(64)]


def _power(b: int) -> int:
    return POWERS[b.bit_length() - 1]


class RunFinder:
    """Runs of a sequence of words that is appended word by word.

    ``runs`` holds ``(start, length, period)`` of each run that has ended; :meth:`close`
    ends those that reach the last word.
    """

    def __init__(self, min_length: int = MIN_LENGTH) -> None:
        # Squares of a period below 8 are caught by blocks of two words, which needs some length.
        self.min_length = max(min_length, 12)
        self.runs: list[tuple[int, int, int]] = []
        self._ids = defaultdict(count().__next__)
        self._seq: list[int] = []
        self._pairs: dict[tuple[int, int], list[int]] = {}  # catchers of two words
        self._met = (-2, -2)  # the last two words at which a pair was caught
        self._blocks: dict[tuple[int, int], list[int]] = {}  # catchers of four words and more
        self._hash = [0]  # of the first 0, 1, 2, ... words, as far as those catchers are set
        self._watched: dict[int, int] = {}  # period -> first word that equals the one a period before

    def extend(self, words: list[str]) -> None:
        """Append ``words``."""
        seq, pairs, watched = self._seq, self._pairs, self._watched
        new = [self._ids[w] for w in words]
        n, last = len(seq), seq[-1] if seq else -1
        seq += new
        older, newer = self._met
        for i, pair in enumerate(zip(chain([last], new), new), n):
            if watched:
                w = pair[1]
                for q in [q for q in watched if seq[i - q] != w]:
                    self._end(q, watched.pop(q), i)
            starts = pairs.get(pair)
            if starts is None:
                if i & 1:
                    pairs[pair] = [i - 1]
                continue
            if i - starts[-1] < 9:
                self._catch(starts, 2, 1, 8, i)
            # Four words can only match where the two before the last two did.
            if i - 2 in (older, newer):
                self._compare_larger(i)
            older, newer = newer, i
            if i & 1:
                starts.append(i - 1)
        self._met = older, newer

    def close(self) -> list[tuple[int, int, int]]:
        """End the runs that reach the last word; all runs by start, then period."""
        for q, first in self._watched.items():
            self._end(q, first, len(self._seq))
        self._watched.clear()
        return sorted(self.runs, key=lambda r: (r[0], r[2]))

    def _suffix(self, i: int, b: int) -> tuple[int, int]:
        """Size and hash of the block of ``b`` words that ends with word ``i``."""
        return b, (self._hash[i + 1] - self._hash[i + 1 - b] * _power(b)) % PRIME

    def _set_catchers(self, end: int) -> None:
        """Set those catchers of four words or more that were completed before word ``end`` and are not set yet."""
        sums, seq, blocks = self._hash, self._seq, self._blocks
        at, total = len(sums) - 1, sums[-1]
        for w in seq[at:end]:
            total = (total * BASE + w + 1) % PRIME
            sums.append(total)
        b = 4
        while b <= end:
            power = _power(b)
            for e in range((at // b + 1) * b, end + 1, b):
                key = b, (sums[e] - sums[e - b] * power) % PRIME
                if key in blocks:
                    blocks[key].append(e - b)
                else:
                    blocks[key] = [e - b]
            b *= 2

    def _compare_larger(self, i: int) -> None:
        """Compare the text's end with the catchers of larger blocks, as long as the smaller ones match."""
        self._set_catchers(i + 1)
        b = 4
        while b <= i:
            starts = self._blocks.get(self._suffix(i, b))
            if starts is None:
                return
            self._catch(starts, b, 2 * b, 4 * b, i)
            b *= 2

    def _catch(self, starts: list[int], b: int, low: int, high: int, i: int) -> None:
        """Watch each period from ``low`` to below ``high`` at which the last ``b`` words came before."""
        seq, watched = self._seq, self._watched
        for s in reversed(starts):
            q = i + 1 - b - s
            if q >= high:
                return
            if q < max(low, 1) or q in watched:
                continue
            # Where a shorter period that divides q covers a whole q, q is not the smallest.
            if any(q % p == 0 and first - p <= i - q + 1 for p, first in watched.items()):
                continue
            first = i + 1
            while first > q and seq[first - 1] == seq[first - 1 - q]:
                first -= 1
            if first <= i:
                watched[q] = first

    def _end(self, q: int, first: int, end: int) -> None:
        """Record the run of period ``q`` that ended before word ``end``, if it is long enough."""
        start = first - q
        if end - start < max(self.min_length, 2 * q):
            return
        root = self._seq[start : start + q]
        if not any(q % p == 0 and root[p:] == root[:-p] for p in range(1, q // 2 + 1)):
            self.runs.append((start, end - start, q))


def find_runs(words: list[str], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start, then period."""
    finder = RunFinder(min_length)
    finder.extend(words)
    return finder.close()


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with every run cut to its first period."""
    kept, at = [], 0
    for a, b in sorted((start + q, start + length) for start, length, q in runs):
        if a > at:
            kept += words[at:a]
        at = max(at, b)
    return kept + words[at:]


def periodic_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """Struct of ``runs``, ``collapsed`` and ``n_words`` of each text.

    ``runs`` lists start, length and period in words, by start, then period; ``collapsed``
    is the text with each run cut to its first period, its words joined by one blank. Null,
    empty and blank texts have no runs and collapse to the empty string.
    """

    @F.pandas_udf(RESULT)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                words = WORD.findall(t or "")
                runs = find_runs(words, min_length)
                rows.append(([{"start": s, "length": n, "period": q} for s, n, q in runs], " ".join(collapse(words, runs)), len(words)))
            yield pd.DataFrame(rows, columns=["runs", "collapsed", "n_words"])

    return of(text)


def run_report(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The number of runs of each document, its longest run and digests of all runs and of the collapsed text.

    ``docs`` has ``doc_id, text``; each of its rows gives one row. ``exponent_milli`` is how
    often the longest run holds its period, in thousandths. Among runs of one length the
    first, then that of the smallest period counts as the longest. Without runs it is null.
    """
    d = docs.select("doc_id", periodic_runs(F.col("text"), min_length).alias("r")).select("doc_id", "r.*")
    # The greatest of (length, -start, -period).
    rank = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    d = d.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(rank).alias("top"), F.array_join(listed, "").alias("listed"), "collapsed")
    return d.select(
        "doc_id",
        "n_runs",
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(F.col("top.length") * 1000 / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def corpus_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs of every document of the corpus."""
    return run_report(read_corpus(spark, root))
