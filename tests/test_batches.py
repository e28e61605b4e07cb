"""Jobs that are stopped midway or rerun on changed inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from floodkit.plans import exports, rasters
from floodkit.session import prepare
from floodkit.sources.tables import read_table


@pytest.fixture
def root(spark, data_dir, tmp_path):
    """A copy of the raster tables that a test may change."""
    prepare(spark)
    for name in ("raster_files", "depth_blocks", "warped_files"):
        read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


class Stops:
    """A writer that fails from the ``n``-th call on, while ``broken``."""

    def __init__(self, write, n: int):
        self.write, self.left, self.broken, self.calls = write, n, True, 0

    def __call__(self, *args, **kwargs):
        self.calls += 1
        if self.broken:
            self.left -= 1
            if self.left < 0:
                raise OSError("the disk is gone")
        return self.write(*args, **kwargs)


def test_an_interrupted_load_keeps_its_chunks(spark, root, monkeypatch):
    def load():
        return exports.load_tiles_chunked(spark, root, chunk=100, batch=per_batch)

    n = rasters.plan_chunks(spark, root, 100).count()
    per_batch = -(-n // 4)
    writer = Stops(exports.write_dataset, 2)
    monkeypatch.setattr(exports, "write_dataset", writer)
    with pytest.raises(RuntimeError, match="batch 3 of 4 failed 3 times"):
        load()
    assert writer.calls == 5
    path = exports.output_dir(spark, "tables/depth_tiles_chunked", root)
    kept = spark.read.parquet(path).select("file_id", "chunk_id").distinct().collect()
    times = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.startswith("part-")}
    assert kept and times

    writer.broken, writer.calls = False, 0
    rows = load().collect()
    assert writer.calls == 2
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.startswith("part-")}
    assert times.items() <= after.items()
    keys = [tuple(r)[:4] for r in rows]
    whole = exports.load_tiles_chunked(spark, root, table="at_once", chunk=100).collect()
    assert len(set(keys)) == len(keys) and sorted(map(tuple, rows)) == sorted(map(tuple, whole))
    assert load().count() == len(rows) and writer.calls == 3


def test_an_interrupted_warp_keeps_its_sources(spark, root, monkeypatch):
    writer = Stops(rasters.write_dataset, 1)
    monkeypatch.setattr(rasters, "write_dataset", writer)
    # No output has been delivered yet.
    monkeypatch.setattr(rasters, "read_table", lambda s, r, t: read_table(s, r, t).limit(0) if t == "warped_files" else read_table(s, r, t))
    todo = rasters.find_missing_outputs(spark, root).count()
    assert todo > 1
    with pytest.raises(RuntimeError, match="batch 2"):
        rasters.resume_warp(spark, root, batch=1)
    writer.broken, writer.calls = False, 0
    got = {r.file_id: r.n_valid for r in rasters.resume_warp(spark, root, batch=1).collect()}
    assert writer.calls == todo - 1
    counts = rasters.warped_sources(spark, root, ("pgra_l",)).groupBy("file_id").count().collect()
    assert got == {f: {r.file_id: r["count"] for r in counts}.get(f, 0) for f in got} and len(got) == todo


def patched(spark, root):
    base = rasters.mosaic_rows(spark, root).select("ix", "iy", "depth")
    both = base.unionByName(rasters.patch_cells(spark, root).select("ix", "iy", "depth"))
    return {(r.ix, r.iy): pytest.approx(r.d) for r in both.groupBy("ix", "iy").agg(F.max("depth").alias("d")).collect()}


def test_the_patched_mosaic_follows_its_sources(spark, root, monkeypatch):
    def now():
        return {(r.ix, r.iy): r.depth for r in rasters.update_window(spark, root).collect()}

    first = now()
    assert first == patched(spark, root)
    files, blocks = (spark.createDataFrame(read_table(spark, root, t).collect(), read_table(spark, root, t).schema) for t in ("raster_files", "depth_blocks"))
    patch = files.where("collection = 'local_patch'").agg(F.min("file_id")).first()[0]
    base = files.where("collection = 'pgra_l'").agg(F.min("file_id")).first()[0]
    # One patch is withdrawn and one base raster delivered again with other depths.
    later = F.when(F.col("file_id") == base, F.col("modified_at") + F.expr("interval 1 day")).otherwise(F.col("modified_at"))
    files.where(F.col("file_id") != patch).withColumn("modified_at", later).write.mode("overwrite").parquet(f"{root}/raster_files.parquet")
    deeper = F.when(F.col("file_id") == base, F.transform("cells", lambda c: F.when(c > 0, c + 7).otherwise(c).cast("float"))).otherwise(F.col("cells"))
    blocks.withColumn("cells", deeper).write.mode("overwrite").parquet(f"{root}/depth_blocks.parquet")
    second = now()
    assert second == patched(spark, root) and second != first

    writer = Stops(rasters.replace_chunks, 0)
    monkeypatch.setattr(rasters, "replace_chunks", writer)
    assert now() == second and writer.calls == 0
