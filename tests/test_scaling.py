"""Jobs whose memory and work must grow no faster than the tables."""

import re

from floodkit.functions import geo
from floodkit.operators.aggregate import union_by_key
from floodkit.operators.raster import block_tiles
from floodkit.operators.spatial_join import cell_parts, grid_side, intersecting_pairs, with_bounds
from floodkit.plans import exports, hazard, overlays, rasters
from floodkit.session import prepare
from floodkit.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_retile_needs_no_python_and_shuffles_no_pixels(spark, data_dir):
    p = plan(rasters.retile(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in p and "posexplode" not in p


def test_blocks_are_cut_along_chunks_and_tiles(spark):
    # Made up: one raster of 5 by 3 pixels in blocks of 4, stored twice, with one missing pixel.
    prepare(spark)
    files = spark.createDataFrame(
        [(1, "a.tif", "c", 3035, 0.0, 0.0, 1.0, 1.0, 5, 3, 1, -9999.0, 4)],
        "file_id long, path string, collection string, srid int, x0 double, y0 double, res_x double, res_y double, "
        "width long, height long, bands int, nodata double, block_size int",
    )
    value = {(x, y): float(10 * y + x) for x in range(5) for y in range(3)} | {(1, 1): -9999.0}
    blocks = [(1, 1, bx, 0, [value.get((4 * bx + i % 4, i // 4), 7.0) for i in range(16)]) for bx in (0, 1)]
    blocks = spark.createDataFrame(blocks * 2, "file_id long, band int, bx int, by int, cells array<float>")
    found = {}
    for r in block_tiles(blocks, files, 2, chunk=3).collect():
        cells = {(3 * r.chunk_id + 2 * r.tx + i % 2, 2 * r.ty + i // 2): v for i, v in enumerate(r.cells) if v is not None}
        assert r.n_valid == len(cells) and not found.keys() & cells.keys()
        found |= cells
    assert found == {k: v for k, v in value.items() if v >= 0}


def test_loaded_tiles_need_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = exports.tile_rows(read_table(spark, root, "depth_blocks"), read_table(spark, root, "raster_files"), 128, 128)
    assert "Python" not in plan(rows)


def test_mosaic_tiles_need_no_python(spark):
    cells = spark.createDataFrame([(-1, 2, 0.5)], "ix long, iy long, depth float")
    tiles = rasters.export_tiles(cells)
    assert "Python" not in plan(tiles)
    assert [(r.ix, r.iy, r.depth) for r in rasters.tile_cells(tiles).collect()] == [(-1, 2, 0.5)]


def test_scenario_maximum_shuffles_no_pixels(spark, data_dir):
    p = plan(rasters.max_across_scenarios(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"hashpartitioning\([^)]*px#", p)


def test_zones_are_repaired_and_transformed_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for rows in (overlays.national_rows(spark, root), hazard.merge_rows(spark, root), overlays.merged_layer_nodes(spark, root)):
        p = rows._jdf.queryExecution().executedPlan().toString()
        assert p.count("geo_buffer0(") == 1 and p.count("geo_transform(") <= 1


def test_zones_of_one_layer_are_spread_over_tasks(spark, data_dir):
    sizes = [len(part) for part in overlays.national_rows(spark, f"{data_dir}/sf0.01").select("fid").rdd.glom().collect()]
    assert max(sizes) < sum(sizes) / 4


def test_unions_of_few_bytes_are_still_spread_over_tasks(spark):
    prepare(spark)
    squares = spark.range(64).selectExpr("id", "concat('POLYGON((', id, ' 0,', id + 1, ' 0,', id + 1, ' 1,', id, ' 0))') AS wkt")
    united = union_by_key(squares.select("id", geo.from_wkt("wkt").alias("geometry")), ["id"])
    sizes = [len(part) for part in united.select("id").rdd.glom().collect()]
    assert sum(sizes) == 64 and max(sizes) < 32


def test_large_outlines_of_one_layer_are_not_cut_as_fine_as_small_ones_of_another(spark):
    # Made up: a row of 400 touching unit squares, and four squares of side 1000 that touch in a row.
    prepare(spark)
    small = spark.range(400).selectExpr("id", "1 AS layer", "id AS x", "1 AS side")
    large = spark.range(4).selectExpr("id + 1000 AS id", "2 AS layer", "id * 1000 AS x", "1000 AS side")
    wkt = "concat('POLYGON((', x, ' 0,', x + side, ' 0,', x + side, ' ', side, ',', x, ' ', side, ',', x, ' 0))')"
    squares = with_bounds(small.union(large).selectExpr("id", "layer", f"{wkt} AS wkt").select("id", "layer", geo.from_wkt("wkt").alias("geometry")))
    assert cell_parts(squares, ["layer"], "id", "geometry", grid_side(squares, keys=["layer"])).count() < 4 * 404
    pairs = intersecting_pairs(squares, squares, keys=["layer"], left_id="id", right_id="id")
    found = {(r.layer, r.l_id, r.r_id) for r in pairs.where("l_id < r_id").collect()}
    assert found == {(1, i, i + 1) for i in range(399)} | {(2, i, i + 1) for i in range(1000, 1003)}
