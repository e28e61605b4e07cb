"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, so each of its documents a number of
copies: a whole part and a fraction. The fractions are rounded dependently. Two
documents pair up and move expected words between them at random until one of the two
is settled; the other meets the next. The words of both together never change, and only
the last document of a source is drawn alone: a source misses its target by less than that
document, which still is much where one document makes up most of the source. Blocks of
documents settle in parallel and leave one open document each; blocks of those
follow, like a reduction tree. Long documents settle first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodkit.llm.common import BLANK_RUN, BLANKS, read_corpus, row_keys, stored

CYCLE = (5, 2, 1)
CAP = 3.0
FAN_IN = 64
SEED = 17


def n_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    t = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(t == "", F.lit(0)).otherwise(F.regexp_count(t, F.lit(BLANK_RUN)) + 1).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """``sources`` with a ``weight``: the values of ``cycle`` in turn, by source name, null last.

    Names are ranked inside their first characters and offset by the counts of the
    names before, so that no task ranks all of them.
    """
    s = sources.withColumn("head", F.substring("source", 1, 4))
    heads = s.groupBy("head").agg(F.count(F.lit(1)).alias("names"))
    before = F.coalesce(F.sum("names").over(Window.orderBy(F.asc_nulls_last("head")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    heads = heads.select(F.col("head").alias("h"), before.alias("before"))
    s = s.join(heads, F.col("head").eqNullSafe(F.col("h")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("head").orderBy("source")) - 1
    turn = F.pmod(place, F.lit(len(cycle))).cast("int")
    return s.withColumn("weight", F.array(*[F.lit(float(c)) for c in cycle])[turn]).drop("head", "h", "before")


def targets(sources: DataFrame, cap: float = CAP) -> DataFrame:
    """``source, source_size, weight`` plus ``target``: all words shared out by weight.

    No target exceeds ``cap`` times its source; what is cut off is shared again among
    the others by weight until none is above. Each pass reads two sums back.
    """
    s = stored(sources)
    limit = cap * F.col("source_size")
    total = s.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(rate) >= limit
        r = s.agg(
            F.sum(F.when(capped, limit)).alias("fixed"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count(F.when(capped, 1)).alias("n"),
        ).first()
        if r["n"] == full or not r["open"]:
            break
        full, rate = r["n"], (total - (r["fixed"] or 0.0)) / r["open"]
    return s.withColumn("target", F.least(F.col("weight") * F.lit(rate), limit))


def _settle(units: Column) -> Column:
    """Fold an array of ``(size, doc_key, text_key, p, u)`` pairwise; returns settled units and one open."""
    unit = "struct<size:bigint,doc_key:bigint,text_key:bigint,p:double,u:double>"
    done = "array<struct<doc_key:bigint,text_key:bigint,extra:int>>"
    start = F.struct(units[0].cast(unit).alias("open"), F.array().cast(done).alias("done"))

    def meet(state: Column, b: Column) -> Column:
        # Sizes are kept negative, so that sorting puts long documents first.
        a = state["open"]
        has_a, lacks_a = -a["size"] * a["p"], -a["size"] * (1 - a["p"])
        has_b, lacks_b = -b["size"] * b["p"], -b["size"] * (1 - b["p"])
        to_a, to_b = F.least(lacks_a, has_b), F.least(has_a, lacks_b)
        # Each direction is the likelier the fewer words it moves, so no document's chance changes.
        gains_a = b["u"] * (to_a + to_b) < to_b
        settled_a = F.when(gains_a, lacks_a <= has_b).otherwise(has_a <= lacks_b)
        rest_b = (has_b + F.when(gains_a, -lacks_a).otherwise(has_a)) / -b["size"]
        rest_a = (has_a + F.when(gains_a, has_b).otherwise(-lacks_b)) / -a["size"]
        done_with = lambda name: F.when(settled_a, a[name]).otherwise(b[name])
        open_with = lambda name: F.when(settled_a, b[name]).otherwise(a[name])
        now = F.struct(done_with("doc_key").alias("doc_key"), done_with("text_key").alias("text_key"), (settled_a == gains_a).cast("int").alias("extra"))
        left = F.struct(*[open_with(n).alias(n) for n in ("size", "doc_key", "text_key")], F.when(settled_a, rest_b).otherwise(rest_a).alias("p"), b["u"].alias("u"))
        return F.struct(left.cast(unit).alias("open"), F.array_append(state["done"], now).cast(done).alias("done"))

    return F.aggregate(F.slice(units, 2, F.size(units)), start, meet)


def rounded(units: DataFrame, group: list[str], fan_in: int = FAN_IN, seed: int = SEED) -> DataFrame:
    """``doc_key, text_key, extra`` (0 or 1) for ``units`` with columns ``group, size, doc_key, text_key, p``.

    ``extra`` is 1 with probability ``p``. Per group the expected and the actual sum of words
    (``size * extra``) differ by less than one document. The random numbers are hashes of
    the row and ``seed``: reruns agree.
    """
    # Number the blocks of each group from small documents to large, so that every level pairs like with like.
    units = units.withColumn("step", F.floor(4 * F.log2(F.col("size"))))
    steps = units.groupBy(*group, "step").agg(F.count(F.lit(1)).alias("n"))
    smaller = F.sum("n").over(Window.partitionBy(*group).orderBy("step")) - F.col("n")
    steps = stored(steps.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("step").alias("_step"), F.ceil(F.col("n") / fan_in).alias("blocks"), F.floor(smaller / fan_in).alias("first")))
    blocks = steps.agg(F.max(F.col("first") + F.col("blocks"))).first()[0] or 1
    same = F.col("step") == F.col("_step")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    block = F.col("first") + F.pmod(F.xxhash64("doc_key", "text_key", F.lit(seed)), F.col("blocks"))
    open_units = units.join(steps, same).withColumn("block", block)
    parts, level = [], 0
    while True:
        u = (F.xxhash64(F.lit(seed), F.lit(level), "doc_key", "text_key") / F.lit(2.0**64)) + 0.5
        row = F.struct((-F.col("size")).alias("size"), "doc_key", "text_key", "p", u.alias("u"))
        folded = open_units.groupBy(*group, "block").agg(F.sort_array(F.collect_list(row)).alias("units"))
        folded = stored(folded.select(*group, "block", _settle(F.col("units")).alias("s")))
        parts.append(folded.select(F.explode("s.done").alias("d")).select("d.*"))
        left = folded.select(*group, "block", (-F.col("s.open.size")).alias("size"), "s.open.doc_key", "s.open.text_key", "s.open.p")
        if blocks <= 1:
            # A number of its own: those of the pairings have shaped which document is left.
            u = F.xxhash64(F.lit(seed), F.lit("last"), "doc_key", "text_key") / F.lit(2.0**64) + 0.5
            parts.append(left.select("doc_key", "text_key", (u < F.col("p")).cast("int").alias("extra")))
            break
        blocks, level = math.ceil(blocks / fan_in), level + 1
        open_units = left.withColumn("block", F.floor(F.col("block") / fan_in))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mixed(docs: DataFrame, cap: float = CAP, cycle: tuple[int, ...] = CYCLE, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, doc_key, text_key, source, size, source_size, target, copies,
    taken``; ``taken`` is ``copies * size``. Null texts have size 0; null sources are
    one source; sources without words are not taken. Rows equal in id and text share
    one decision.
    """
    rows = stored(docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), "source", n_words(F.col("text")).alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = stored(targets(cyclic_weights(sizes, cycle), cap).select(F.col("source").alias("s"), "source_size", "target"))
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(cap))).otherwise(F.lit(0.0))
    rows = rows.join(shares, F.col("source").eqNullSafe(F.col("s"))).withColumn("ratio", ratio)
    rows = rows.withColumn("whole", F.floor("ratio")).withColumn("p", F.col("ratio") - F.col("whole"))
    units = rows.where((F.col("p") > 0) & (F.col("size") > 0)).select("source", "size", "doc_key", "text_key", "p").dropDuplicates(["doc_key", "text_key", "source"])
    extra = rounded(units, ["source"], seed=seed)
    extra = extra.groupBy("doc_key", "text_key").agg(F.max("extra").alias("extra"))
    rows = rows.join(extra, ["doc_key", "text_key"], "left")
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")
    return rows.withColumn("copies", copies).select(
        "doc_id", "doc_key", "text_key", "source", "size", "source_size", "target", "copies", (F.col("size") * copies).alias("taken")
    )


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document of the corpus when sources weigh 5, 2, 1 in turn."""
    return mixed(read_corpus(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
