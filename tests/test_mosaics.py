"""Warping, mosaics and overviews against values worked out by hand or cell by cell."""

from __future__ import annotations

from floodkit.operators.raster import mosaic_last, warp_bilinear
from floodkit.plans import rasters
from floodkit.session import prepare

FILES = "file_id long, position long, path string, collection string, srid int, x0 double, y0 double, res_x double, res_y double, width long, height long, bands int, nodata double, block_size int"
NO = -9999.0


def warped(spark, rasters_, shift: float = 0.0):
    """Small rasters on the lattice corner (1000, 2000), in blocks of 2 by 2; blocks without values are not stored."""
    prepare(spark)
    files, blocks = [], []
    for i, rows in enumerate(rasters_):
        h, w = len(rows), len(rows[0])
        files.append((i, i, f"/{i}.tif", "made up", 3035, 5000.0 + shift, 10000.0 - shift, 5.0, 5.0, w, h, 1, None, 2))
        for by in range((h + 1) // 2):
            for bx in range((w + 1) // 2):
                cells = [float(rows[y][x]) if y < h and x < w else 77.0 for y in (2 * by, 2 * by + 1) for x in (2 * bx, 2 * bx + 1)]
                if any(c not in (NO, 77.0) for c in cells):
                    blocks.append((i, 1, bx, by, cells))
    b = spark.createDataFrame(blocks + blocks[:1], "file_id long, band int, bx int, by int, cells array<float>")
    return warp_bilinear(b, spark.createDataFrame(files, FILES), keep=("position",))


def placed(rows) -> dict[tuple[int, int], float]:
    """Depths by column and row from the top left corner."""
    return {(r.ix - 1000, 1999 - r.iy): r.depth for r in rows.collect()}


def test_the_last_source_with_a_value_wins(spark):
    first = [[1, 2, 3], [4, 5, 6], [7, 8, NO]]
    second = [[9, NO, NO], [NO, 0, NO]]
    m = mosaic_last(warped(spark, [first, second]))
    assert placed(m) == {(0, 0): 9, (1, 0): 2, (2, 0): 3, (0, 1): 4, (1, 1): 0, (2, 1): 6, (0, 2): 7, (1, 2): 8}
    assert {r.file_id for r in m.where("depth in (0, 9)").collect()} == {1}


def test_values_between_pixels_are_means_across_blocks(spark):
    # Shifted by half a pixel, each lattice centre lies in the middle of four pixels.
    got = placed(warped(spark, [[[0, 4, 8], [4, 8, NO], [NO, NO, 3]]], 2.5))
    middle = {(1, 1): 4, (2, 1): 20 / 3, (1, 2): 6, (2, 2): 5.5}
    edges = {(0, 0): 0, (1, 0): 2, (2, 0): 6, (3, 0): 8, (0, 1): 2, (0, 2): 4, (3, 1): 8, (3, 2): 3, (2, 3): 3, (3, 3): 3}
    want = middle | edges
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
