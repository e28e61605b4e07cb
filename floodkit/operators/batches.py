"""Long jobs done in batches, so that an interrupted run keeps what it has finished.

Spark publishes a write only when all of it has succeeded. A load of many hours that is
one write therefore leaves nothing behind when it is stopped. Here the work is cut into
bounded batches; each is written on its own and then noted in a journal, and a later run
does only what the journal lacks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodkit.operators.ranking import with_positions
from floodkit.session import materialize
from floodkit.sources.sinks import path_exists


def finished_items(like: DataFrame, journal: str, keys: list[str]) -> DataFrame | None:
    """The ``keys`` that ``journal`` lists as done, or None before the first batch."""
    spark = like.sparkSession
    if not path_exists(spark, journal):
        return None
    return spark.read.schema(like.select(*keys).schema).parquet(journal)


def run_in_batches(
    items: DataFrame, journal: str, keys: list[str], work: Callable[[DataFrame], None], size: int, attempts: int = 3
) -> int:
    """Call ``work`` on those ``items`` that are not done yet, about ``size`` at a time; return the number of batches.

    ``keys`` name an item, and neighbouring keys share a batch. ``work`` must replace what
    it wrote for the same items before: a run that stops after the write but before
    the journal entry repeats that batch. A failing batch is tried up to ``attempts``
    times; then the run ends with an error and the batches before it stay done.
    """
    done = finished_items(items, journal, keys)
    left = materialize(items if done is None else items.join(done, keys, "left_anti"))
    count = left.count()
    # A first run without items still writes its empty result.
    batches = max(-(-count // size), 1 if done is None else 0)
    if batches > 1:
        left = with_positions(left, [F.col(k) for k in keys], name="_position")
        left = materialize(left.withColumn("_batch", F.floor((F.col("_position") - 1) / size)).drop("_position"))
    for b in range(batches):
        batch = left.where(F.col("_batch") == b).drop("_batch") if batches > 1 else left
        for attempt in range(1, attempts + 1):
            try:
                work(batch)
                break
            except Exception as e:
                if attempt == attempts:
                    raise RuntimeError(f"batch {b + 1} of {batches} failed {attempts} times; the batches before it are kept") from e
                logging.getLogger(__name__).warning("batch %d of %d failed, attempt %d: %s", b + 1, batches, attempt, e)
        batch.select(*keys).coalesce(1).write.mode("append").parquet(journal)
    return batches
