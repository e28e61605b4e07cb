"""Required behaviour of the jobs beyond their rows: refusals, reruns and resumption."""

from __future__ import annotations

import os

import pytest

from floodkit.plans import exports, geometry, rasters
from floodkit.session import output_dir, prepare
from floodkit.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_area_limit_in_degrees_is_refused(spark):
    prepare(spark)
    with pytest.raises(ValueError):
        geometry.keep_valid_polygons(spark.range(1), 0.25, srid=4326)


def test_layer_export_rerun_overwrites(spark, root):
    first = {r.layer_id: r.n_rows for r in exports.write_vector_layers(spark, root).collect()}
    second = {r.layer_id: r.n_rows for r in exports.write_vector_layers(spark, root).collect()}
    assert first == second
    path = output_dir(spark, "vector_layers", root)
    assert sorted(os.listdir(path))[:1] and all(d.startswith("layer_id=") or d.startswith("_") or d.startswith(".") for d in os.listdir(path))


def test_chunked_load_resumes_without_duplicates(spark, root):
    first = exports.load_tiles_chunked(spark, root).collect()
    second = exports.load_tiles_chunked(spark, root).collect()

    def key(r):
        return (r.file_id, r.chunk_id, r.tx, r.ty)

    assert len({key(r) for r in second}) == len(second) == len(first)
    assert {key(r): r.n_valid for r in first} == {key(r): r.n_valid for r in second}


def test_resumed_warp_does_not_redo_finished_outputs(spark, root):
    store = output_dir(spark, "resume_warp/pgra_l", root)
    first = {r.file_id: r.n_valid for r in rasters.resume_warp(spark, root).collect()}
    stamps = {d: os.path.getmtime(os.path.join(store, d)) for d in os.listdir(store) if d.startswith("file_id=")}
    second = {r.file_id: r.n_valid for r in rasters.resume_warp(spark, root).collect()}
    assert first == second
    assert all(os.path.getmtime(os.path.join(store, d)) == t for d, t in stamps.items())


def test_stored_raster_tiles_read_back_to_the_same_pixels(spark, root):
    rasters.write_raster_tiles(spark, root).collect()
    tiles = spark.read.parquet(output_dir(spark, "raster_tiles", root))
    heights = {r.file_id: r.height for r in read_table(spark, root, "raster_files").collect()}
    got = {}
    for t in tiles.collect():
        ny = -(-heights[t.file_id] // 2000)
        cx, cy = divmod(t.chunk_id, ny)
        for i, v in enumerate(t.cells):
            if v is not None:
                got[(t.file_id, t.band, cx * 2000 + t.tx * 128 + i % 128, cy * 2000 + t.ty * 128 + i // 128)] = v
    want = {(r.file_id, r.band, r.px, r.py): r.depth for r in rasters.decode_raster_blocks(spark, root).collect()}
    assert got == want
