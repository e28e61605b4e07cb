"""Licence scan: ordered signature rules over whole texts.

A text is reduced to lower-case words. One search for the keywords' common words
decides whether it can hold a licence at all; then each rule whose keyword occurs
looks up all its matches. Overlaps are settled: a match inside another is dropped; of those
that merely overlap, the one with the highest priority stays first, then the highest that
does not touch it, and so on.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.llm.common import let, read_corpus
from floodkit.llm.license_rules import base_rules, more_rules

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
# Words of everyday text that never single out a licence.
COMMON = set("a all and any as do every except for from good in is it may no not of on or provided same so software source terms that the this to under use used v version what with you".split())
SPOT = "struct<first:int,past:int,priority:int,label:string,base:boolean>"


def word_line(text: Column) -> Column:
    """The words of ``text``, each between single blanks; one blank if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), NOT_WORD, " ")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def telling_words(keywords: list[str]) -> list[str]:
    """A few words of which every keyword contains at least one, preferring words many keywords share."""
    uses = Counter(w for k in keywords for w in set(k.split()) if w.isalpha() and w not in COMMON)
    return sorted({max((w for w in k.split() if w not in COMMON and not w.isdigit()), key=lambda w: (uses[w], len(w), w)) for k in keywords})


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: list[tuple[str, int, str, str]], base: bool) -> list[Column]:
    return [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(priority).alias("priority"),
            F.lit(f" {keyword} ").alias("keyword"),
            F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"),
            F.lit(base).alias("base"),
        )
        for label, priority, keyword, pattern in rules
    ]


def _spots(line: Column, rule: Column) -> Column:
    """All matches of one rule as ``(first, past, priority, label, base)``, counted in words from 0."""

    def placed(parts: Column) -> Column:
        gaps, hits = parts["gaps"], parts["hits"]

        def step(state: Column, i: Column) -> Column:
            first = state["at"] + _blanks(gaps[i])
            past = first + _blanks(hits[i]) + 1
            spot = F.struct(first.alias("first"), past.alias("past"), rule["priority"], rule["label"], rule["base"]).cast(SPOT)
            return F.struct((past - 1).alias("at"), F.array_append(state["found"], spot).alias("found"))

        start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{SPOT}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step)["found"]

    parts = F.struct(F.split(line, rule["pattern"], -1).alias("gaps"), F.regexp_extract_all(line, rule["pattern"], F.lit(0)).alias("hits"))
    return let(parts, lambda p: F.when(F.size(p["hits"]) == 0, F.array().cast(f"array<{SPOT}>")).otherwise(placed(p)))


def _settled(spots: Column) -> Column:
    """Labels and highest priority left after overlaps are resolved.

    ``spots`` come in order of their start, longer ones first. One sweep gathers those that
    hang together and leaves out those inside another.
    """
    none = F.array().cast(f"array<{SPOT}>")
    start = F.struct(none.alias("group"), F.lit(-1).alias("past"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("top"))
    rank = lambda a, b: F.when(a["priority"] != b["priority"], b["priority"] - a["priority"]).otherwise(a["first"] - b["first"])

    def keep(kept: Column, b: Column) -> Column:
        meets = F.exists(kept, lambda k: (k["first"] < b["past"]) & (b["first"] < k["past"]))
        return F.when(meets, kept).otherwise(F.array_append(kept, b))

    def close(state: Column) -> Column:
        kept = F.when(F.size(state["group"]) < 2, state["group"]).otherwise(F.aggregate(F.array_sort(state["group"], rank), none, keep))
        labels = lambda k: F.array_union(state["labels"], F.transform(k, lambda x: x["label"]))
        top = lambda k: F.greatest(state["top"], F.array_max(F.transform(k, lambda x: x["priority"])))
        return let(kept, lambda k: F.struct(labels(k).alias("labels"), top(k).alias("top")))

    def meet(state: Column, b: Column) -> Column:
        with_b = F.struct(F.array_append(state["group"], b).alias("group"), b["past"].alias("past"), state["labels"].alias("labels"), state["top"].alias("top"))
        alone = let(close(state), lambda d: F.struct(F.array(b).alias("group"), b["past"].alias("past"), d["labels"].alias("labels"), d["top"].alias("top")))
        return F.when(b["first"] >= state["past"], alone).when(b["past"] <= state["past"], state).otherwise(with_b)

    return F.aggregate(spots, start, meet, close)


def scanned(docs: DataFrame, min_priority: int = 0) -> DataFrame:
    """Licences named in each row of ``docs`` (``doc_id, text``).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover all places of the
    base phrases, overlapped or not; ``labels`` adds what the other rules find once
    overlaps are resolved. ``score`` is the highest priority found, as a share of 100.
    Null and empty texts have no words and no labels.
    """
    base, more = base_rules(), [r for r in more_rules() if r[1] >= min_priority]
    table = F.array(*_rule_table(base, True), *_rule_table(more, False))
    # Case-insensitive for A-Z only, so most texts are never lower-cased.
    gate = F.col("line").rlike(f"(?i) (?:{'|'.join(telling_words([r[2] for r in base + more]))}) ")
    lines = docs.select("doc_id", word_line(F.col("text")).alias("line"))

    def found(line: Column) -> Column:
        hits = F.filter(table, lambda r: F.contains(line, r["keyword"]))
        return F.sort_array(F.flatten(F.transform(hits, lambda r: _spots(line, r))))

    rows = lines.select("doc_id", (_blanks(F.col("line")) - 1).cast("long").alias("n_words"), F.when(gate, let(ascii_lower(F.col("line")), found)).alias("spots"))
    named = F.filter("spots", lambda s: s["base"])
    starts = F.transform(named, lambda s: s["first"])
    order = lambda a, b: F.when(a["first"] != b["first"], a["first"] - b["first"]).when(a["past"] != b["past"], b["past"] - a["past"]).otherwise(b["priority"] - a["priority"])
    rows = rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(named), F.lit(0)).alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_distinct(F.transform(named, lambda s: s["label"])).alias("base"),
        F.when(F.size("spots") > 0, _settled(F.array_sort("spots", order))).alias("left"),
    )
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.greatest("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        joined(F.coalesce("base", none)).alias("base_labels"),
        joined(F.array_union(F.coalesce("base", none), F.coalesce("left.labels", none))).alias("labels"),
        (F.coalesce("left.top", F.lit(0)) / 100).alias("score"),
    )


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document of the corpus."""
    return scanned(read_corpus(spark, root))
