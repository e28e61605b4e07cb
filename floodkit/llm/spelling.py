"""Spelling variants: words that differ by one letter, grouped under their common form.

All words form a trie, kept as a table of edges. A state says how far one word has been
spelled along the trie: ``(word, position, node, edits)``. Level by level, the states are
joined with the edges that leave their nodes. A state without an edit follows the word's own
letter, and also branches off with one letter replaced or left out; a state with an edit may
only follow the word's letters. Where a single word lies below an edge, the two words'
remaining letters are compared at once, so the walk ends as soon as words part. States
that reach another word are neighbours.

A replacement is looked for from one side and an inserted letter only as the other word's
missing one, so each pair of neighbours is found once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import crowd_parts, read_corpus, stored

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Closes every word in the trie; sorts before all letters and is none itself.
END = "\n"


def corpus_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: each run of letters in ``docs`` (``doc_id, text``), with A-Z in lower case.

    Null texts and texts without letters give no rows.
    """
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def _letter(word: Column, position: Column) -> Column:
    return F.substring(word, position + 1, F.lit(1))


def _rest(word: Column, position: Column) -> Column:
    return F.substring(word, position + 1, F.length(word))


def _next_level(states: DataFrame, depth: int) -> DataFrame:
    """States one letter further down the trie; ``near`` is set where a state has reached its neighbour."""
    own = states.where("edits = 0").select("node", "word", _letter(F.col("word"), F.lit(depth)).alias("letter"))
    edges = own.groupBy("node", "letter").agg(F.count("*").alias("below"), F.min("word").alias("only"))
    states, edges = crowd_parts(states, edges, "node", F.col("word"))
    word, at = F.col("word"), F.col("position")
    states = states.withColumn("own", _letter(word, at))
    met = states.join(edges, (states["node"] == edges["node"]) & (states["part"] == edges["part"]) & ((F.col("edits") == 0) | (F.col("own") == F.col("letter"))))
    # One letter further: the own letter, or another in its place. Two further: the own letter is left out.
    letter, own, moved = F.col("letter"), F.col("own"), F.col("moved")
    one = (moved == 1) & ((letter == own) | ((own != END) & (letter > own)))
    two = (moved == 2) & (own != END) & (letter != own) & (letter == _letter(word, at + 1))
    met = met.withColumn("moved", F.explode(F.array(F.lit(1), F.lit(2)))).where(one | two)
    met = met.select(
        "word",
        (at + moved).alias("position"),
        F.when((moved == 1) & (letter == own), F.col("edits")).otherwise(1).alias("edits"),
        F.concat(states["node"], letter).alias("node"),
        F.when(F.col("below") == 1, F.col("only")).alias("near"),
    )
    reached = (F.col("edits") == 1) & (_rest(word, F.col("position")) == _rest(F.col("near"), F.lit(depth + 1)))
    return met.where(F.col("near").isNull() | reached)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near``: each pair of the distinct ``word`` values that one inserted, deleted or replaced letter sets apart.

    Every pair is listed once.
    """
    states = stored(words.select(F.concat("word", F.lit(END)).alias("word"), F.lit(0).alias("position"), F.lit(0).alias("edits"), F.lit("").alias("node")))
    found, depth = [], 0
    while not states.isEmpty():
        level = stored(_next_level(states, depth))
        found.append(level.where(F.col("near").isNotNull()).select(F.rtrim("word", F.lit(END)).alias("word"), F.rtrim("near", F.lit(END)).alias("near")))
        states = level.where(F.col("near").isNull()).drop("near")
        depth += 1
    return reduce(DataFrame.unionAll, found) if found else words.select("word", F.col("word").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each ``word`` ends up when its ``form`` is followed to the last.

    Each round doubles the steps taken, and forms grow in number along the way, so a few
    rounds are enough.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word long and frequent enough.

    ``words`` has a column ``word`` with a row per occurrence; nulls are left out. ``n``
    counts a word's occurrences and ``n_near`` its neighbours. ``form`` is the most frequent
    neighbour (of equally frequent ones the first in code-point order), if it occurs at
    least ``ratio`` times as often, else null; ``form_n`` counts it. ``root`` is the last word
    reached from form to form, or the word itself.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    pairs = neighbours(counted.select("word"))
    pairs = pairs.unionAll(pairs.select("near", "word"))
    near = pairs.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    d = counted.join(best, "word", "left")
    fits = F.col("form_n") >= ratio * F.col("n")
    d = stored(d.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("form")).alias("form"), F.when(fits, F.col("form_n")).alias("form_n")))
    roots = _roots(d.where(F.col("form").isNotNull()))
    return d.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of the corpus."""
    return spelling_variants(corpus_words(read_corpus(spark, root)))
