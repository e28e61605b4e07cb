"""Quality rules whose cut-offs adapt to each language and source.

Every document gets counts of words, symbols, repeated lines and repeated word
windows. Fixed rules reject what is broken anywhere; beyond them a document is
rejected when one of its ratios lies far outside the usual range of its own
language and source. The ranges come from quantile sketches: counts per
logarithmic bin, which add up across partitions, sources and days, give the same
quantiles on every run and are off by at most the bin width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodkit.llm.common import BLANKS, let, read_corpus, row_keys, stored, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"

# Ratio -> slack: how far above the upper quartile a value may always lie.
RATIOS = {"symbol_ratio": 0.05, "capital_ratio": 0.15, "repeat_ratio": 0.24, "dup_line_ratio": 0.5}
SPREAD = 6.0
# A group's own rows count against this many of the wider group's.
PRIOR_ROWS = 200
GROWTH = 1.05


def repeated_words(w: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more in the text."""

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            twice = F.filter(p, lambda x, k: F.coalesce((F.get(p, k - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(s: Column) -> Column:
            steps = F.transform(s, lambda x, k: F.least(F.lit(window), F.coalesce(x - F.get(s, k - 1), F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return let(let(placed, starts), total)

    def of_windows(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))

    def of_hashes(h: Column) -> Column:
        # get() past the end is null; those windows are cut off again.
        spans = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, window)]))
        return F.when(F.size(h) <= window, F.lit(0)).otherwise(let(F.slice(spans, 1, F.size(h) - (window - 1)), of_windows))

    return let(F.transform(w, lambda x: F.xxhash64(x)), of_hashes)


def measures(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs`` (``doc_id, text, lang, source``); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def of_words(w: Column) -> Column:
        chars = F.aggregate(w, F.lit(0), lambda total, x: total + F.length(x))
        return F.struct(F.size(w).alias("n_words"), chars.alias("chars"), repeated_words(w).alias("n_repeat_words"))

    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        *row_keys(F.col("doc_id"), F.col("text")),
        let(words(text), of_words).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit(CAPITALS)).alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.select(
        "doc_id",
        "doc_key",
        "text_key",
        "lang",
        "source",
        F.col("w.n_words").cast("long").alias("n_words"),
        F.col("w.chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.dup").cast("long").alias("n_dup_lines"),
        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"),
        share(F.col("n_symbols"), F.col("w.chars")).alias("symbol_ratio"),
        share(F.col("n_capitals"), F.col("w.chars")).alias("capital_ratio"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeat_ratio"),
        share(F.col("lines.dup"), F.col("lines.n")).alias("dup_line_ratio"),
    )


def quantile_sketch(rows: DataFrame, keys: list[str], ratios: list[str]) -> DataFrame:
    """Mergeable sketch ``keys, ratio, bin, n``: how many rows fall in each logarithmic bin.

    Sketches of disjoint row sets merge by adding ``n``. Zero has a bin of its own.
    """
    cells = F.array(*[F.struct(F.lit(r).alias("ratio"), F.col(r).alias("x")) for r in ratios])
    bin_of = F.when(F.col("c.x") > 0, F.ceil(F.log(F.col("c.x")) / F.log(F.lit(GROWTH)))).otherwise(F.lit(-(10**6)))
    return rows.select(*keys, F.explode(cells).alias("c")).groupBy(*keys, F.col("c.ratio").alias("ratio"), bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def upper_limits(sketch: DataFrame, keys: list[str], slack: dict[str, float] = RATIOS, spread: float = SPREAD) -> DataFrame:
    """Per group the number of rows and the highest usual value of each ratio.

    The limit is the upper quartile plus ``spread`` times the distance between the
    quartiles plus the ratio's slack, so groups without outliers lose nothing.
    """
    part = Window.partitionBy(*keys, "ratio")
    below = F.sum("n").over(part.orderBy("bin")) / F.sum("n").over(part)
    value = F.when(F.col("bin") > -(10**6), F.pow(F.lit(GROWTH), F.col("bin"))).otherwise(F.lit(0.0))
    q = sketch.select(*keys, "ratio", "n", value.alias("x"), below.alias("below"))
    at = lambda share: F.min(F.when(F.col("below") >= share, F.col("x")))
    q = q.groupBy(*keys, "ratio").agg(F.sum("n").alias("n"), at(0.25).alias("q1"), at(0.75).alias("q3"))
    limit = lambda r: F.max(F.when(F.col("ratio") == r, F.col("q3") + spread * (F.col("q3") - F.col("q1")) + slack[r])).alias(f"max_{r}")
    return q.groupBy(*keys).agg(F.max("n").alias("group_rows"), *[limit(r) for r in slack])


def with_prior(sketch: DataFrame, keys: list[str], wider: DataFrame, shared: list[str], rows: float, steps: int = 20) -> DataFrame:
    """``sketch`` by ``keys`` with ``rows`` more rows in each group, spread like those of its wider group.

    ``wider`` is a sketch by ``shared``, some of the ``keys``. Its shape is taken at ``steps``
    even quantiles.
    """
    part = Window.partitionBy(*shared, "ratio")
    below = F.sum("n").over(part.orderBy("bin")) / F.sum("n").over(part)
    at = [F.min(F.when(F.col("below") >= (k + 0.5) / steps, F.col("bin"))) for k in range(steps)]
    shape = wider.select(*shared, "ratio", "bin", below.alias("below")).groupBy(*shared, "ratio").agg(F.array(*at).alias("bins"))
    shape = shape.select(*[F.col(k).alias(f"_{k}") for k in shared], F.col("ratio").alias("_ratio"), F.explode("bins").alias("bin"))
    same = F.col("ratio") == F.col("_ratio")
    for k in shared:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    more = sketch.select(*keys, "ratio").distinct().join(shape, same).select(*keys, "ratio", "bin", F.lit(rows / steps).alias("n"))
    return sketch.withColumn("n", F.col("n").cast("double")).unionByName(more)


def judged(docs: DataFrame, prior_rows: float = PRIOR_ROWS) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words repeated. ``kept``:
    neither that nor an outlier. The usual range of a source in a language comes from its
    own documents and ``prior_rows`` more that are spread like the language's, and that of a
    language likewise from all documents. A small group thus follows the wider one, and
    the more it grows, the more it goes by its own.
    Null languages and sources are groups of their own. Empty tables give no rows.
    """
    rows = stored(measures(docs))
    fine = stored(quantile_sketch(rows, ["lang", "source"], list(RATIOS)))
    wide = fine.groupBy("lang", "ratio", "bin").agg(F.sum("n").alias("n"))
    whole = fine.groupBy("ratio", "bin").agg(F.sum("n").alias("n"))
    wide = with_prior(wide, ["lang"], whole, [], prior_rows)
    limits = upper_limits(with_prior(fine, ["lang", "source"], wide, ["lang"], prior_rows), ["lang", "source"]).alias("m")
    rows = rows.alias("d").join(limits, F.col("d.lang").eqNullSafe(F.col("m.lang")) & F.col("d.source").eqNullSafe(F.col("m.source")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    outlier = F.lit(False)
    for r in RATIOS:
        outlier = outlier | F.coalesce(F.col(f"d.{r}") > F.col(f"m.max_{r}"), F.lit(False))
    return rows.select("d.*", failed.alias("base_failed"), (~failed & ~outlier).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RATIOS]
    return judged(read_corpus(spark, root)).select(*out)
