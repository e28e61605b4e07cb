"""Whole jobs on the small tables, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodkit.functions import attributes as A
from floodkit.functions import geo
from floodkit.plans import overlays, rasters
from floodkit.session import prepare
from floodkit.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def gs(spark):
    return prepare(spark)


def test_return_period_rules(gs):
    texts = ["20-50", "TR 200", "-9999", "-5", "0.5", "1.000", "n.d.", None, "  100 ", ""]
    df = gs.createDataFrame([(t, None) for t in texts], "t string, n double")
    parsed = [r.p for r in df.select(A.parse_return_period("t", "n").alias("p")).collect()]
    assert parsed == [20, 200, 9999, 5, 0, 0, None, None, 100, None]
    cleaned = [r.c for r in df.select(A.clean_return_period(A.parse_return_period("t", "n"), F.lit("M")).alias("c")).collect()]
    assert cleaned == [20, 200, 50, 5, 50, 50, 50, 50, 100, 50]
    nums = gs.createDataFrame([(None, v) for v in [float("nan"), 0.0, -1.0, 9999.0, 1000.0, 30.0]], "t string, n double")
    got = [r.c for r in nums.select(A.clean_return_period(A.parse_return_period("t", "n"), F.lit("H")).alias("c")).collect()]
    assert got == [10, 10, 10, 10, 50, 30]


def _boxes(gs, root):
    z = read_table(gs, root, "hazard_zones").where(F.col("geometry").isNotNull() & ~geo.is_empty("geometry"))
    b = geo.bounds("geometry")
    return [(r.layer_id, r.fid, r.b) for r in z.select("layer_id", "fid", b.alias("b")).collect()]


def test_envelope_join_matches_all_pairs(gs, root):
    rows = _boxes(gs, root)
    want = set()
    for la, fa, a in rows:
        for lb, fb, b in rows:
            if la == lb and fa < fb and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]:
                want.add((la, fa, fb))
    got = overlays.envelope_join(gs, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_overlapping_pair_counts_match_all_pairs(gs, root):
    z = read_table(gs, root, "hazard_zones").select("layer_id", "fid", geo.buffer0("geometry").alias("g")).where(
        F.col("g").isNotNull() & ~geo.is_empty("g")
    )
    # Brute force over all pairs of a layer; fine for a few hundred rows.
    pairs = z.alias("a").join(z.alias("b"), (F.col("a.layer_id") == F.col("b.layer_id")) & (F.col("a.fid") != F.col("b.fid")))
    want = {r.layer_id: r.n for r in pairs.where(geo.intersects("a.g", "b.g")).groupBy(F.col("a.layer_id").alias("layer_id")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.layer_id: r.n_pairs for r in overlays.count_overlapping_pairs(gs, root).collect()}
    assert {k: v for k, v in got.items() if v} == want
    assert set(got) == {r.layer_id for r in z.select("layer_id").distinct().collect()}


def test_retiled_cells_hold_the_decoded_pixels(gs, root):
    t = 16
    tiles = rasters.assemble_tiles(rasters.decode_raster_blocks(gs, root), t).collect()
    pix = {(r.file_id, r.band, r.px, r.py): r.depth for r in rasters.decode_raster_blocks(gs, root).collect()}
    seen = 0
    for tile in tiles:
        for i, v in enumerate(tile.cells):
            if v is None:
                continue
            key = (tile.file_id, tile.band, tile.tx * t + i % t, tile.ty * t + i // t)
            assert pix[key] == pytest.approx(v)
            seen += 1
        assert tile.n_valid == sum(v is not None for v in tile.cells)
    assert seen == len(pix)


def test_bilinear_warp_matches_a_direct_evaluation(gs, root):
    files = read_table(gs, root, "raster_files").where(F.col("collection").isin("pgra_l", "pgra_m", "pgra_h"))
    warped = rasters.warp_bilinear_query(gs, root)
    sample = warped.orderBy(F.xxhash64("file_id", "ix", "iy")).limit(300)
    centres = sample.join(files, "file_id").select(
        "file_id", "ix", "iy", "depth", "x0", "y0", "res_x", "res_y",
        geo.transform_xy((F.col("ix") + 0.5) * 5.0, (F.col("iy") + 0.5) * 5.0, F.lit(3035), F.col("srid")).alias("s"),
    ).collect()
    pix = {}
    for r in rasters.decode_raster_blocks(gs, root).where("band = 1").collect():
        pix[(r.file_id, r.px, r.py)] = r.depth
    assert centres
    for c in centres:
        u = (c.s[0] - c.x0) / c.res_x - 0.5
        v = (c.y0 - c.s[1]) / c.res_y - 0.5
        i0, j0 = math.floor(u), math.floor(v)
        num = den = 0.0
        for di in (0, 1):
            for dj in (0, 1):
                d = pix.get((c.file_id, i0 + di, j0 + dj))
                if d is None:
                    continue
                w = (1 - abs(u - (i0 + di))) * (1 - abs(v - (j0 + dj)))
                num += w * d
                den += w
        assert den > 0
        assert c.depth == pytest.approx(num / den, rel=1e-3, abs=1e-3)
    assert np.isfinite([c.depth for c in centres]).all()


def test_bilinear_warp_misses_no_cell(gs, root):
    files = read_table(gs, root, "raster_files").where(F.col("collection").isin("pgra_l", "pgra_m", "pgra_h"))
    small = files.orderBy(F.col("width") * F.col("height"), "file_id").first()
    grid = rasters.plan_target_grids(gs, root).where(F.col("file_id") == small.file_id).first()
    ix = F.explode(F.sequence(F.floor(F.lit(grid.t_x0) / 5) - 2, F.floor(F.lit(grid.t_x0 + grid.t_width * 5) / 5) + 2))
    iy = F.explode(F.sequence(F.floor(F.lit(grid.t_y0 - grid.t_height * 5) / 5) - 2, F.floor(F.lit(grid.t_y0) / 5) + 2))
    cells = gs.range(1).select(ix.alias("ix")).select("ix", iy.alias("iy"))
    cells = cells.select("ix", "iy", geo.transform_xy((F.col("ix") + 0.5) * 5.0, (F.col("iy") + 0.5) * 5.0, F.lit(3035), F.lit(small.srid)).alias("s")).collect()
    valid = {(r.px, r.py) for r in rasters.decode_raster_blocks(gs, root).where((F.col("file_id") == small.file_id) & (F.col("band") == 1)).collect()}
    want = set()
    for c in cells:
        u = (c.s[0] - small.x0) / small.res_x - 0.5
        v = (small.y0 - c.s[1]) / small.res_y - 0.5
        i0, j0 = math.floor(u), math.floor(v)
        w = sum(
            (1 - abs(u - (i0 + di))) * (1 - abs(v - (j0 + dj)))
            for di in (0, 1)
            for dj in (0, 1)
            if (i0 + di, j0 + dj) in valid
        )
        if w > 0:
            want.add((c.ix, c.iy))
    got = {(r.ix, r.iy) for r in rasters.warp_bilinear_query(gs, root).where(F.col("file_id") == small.file_id).collect()}
    assert got == want


def test_zero_depths_outside_districts_are_dropped(gs, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.file_id, r.px, r.py) for r in rasters.mask_zeros_outside(gs, root).collect()}
    f = read_table(gs, root, "raster_files").where(F.col("collection") == "local_patch")
    pix = rasters.valid_pixels(read_table(gs, root, "depth_blocks"), f, band=1).join(f.select("file_id", "x0", "y0", "res_x", "res_y"), "file_id")
    pix = pix.select(
        "file_id", "px", "py", "depth",
        (F.col("x0") + (F.col("px") + 0.5) * F.col("res_x")).alias("cx"),
        (F.col("y0") - (F.col("py") + 0.5) * F.col("res_y")).alias("cy"),
    )
    districts = read_table(gs, root, "district_bounds").select(geo.transform("geometry", F.col("srid"), F.lit(3035)).alias("g"))
    # Brute force: every zero pixel against every district row.
    zeros = pix.where("depth = 0")
    inside = zeros.crossJoin(districts).where(geo.covers_point("g", "cx", "cy")).select("file_id", "px", "py").distinct()
    want = {(r.file_id, r.px, r.py) for r in pix.where("depth != 0").select("file_id", "px", "py").collect()}
    want |= {(r.file_id, r.px, r.py) for r in inside.collect()}
    assert got == want
    assert zeros.count() > 0


def test_district_areas_equal_whole_group_unions(gs, root):
    from floodkit.operators.aggregate import union_by_key
    from floodkit.plans import hazard

    got = {(r.adb, r.rp): r.area for r in hazard.hazard_area_by_district(gs, root).collect()}
    rows = hazard.district_map_rows(gs, root)
    whole = union_by_key(rows, ["adb", "rp"]).select("adb", "rp", geo.area("geometry").alias("a"))
    want = {(r.adb, r.rp): r.a for r in whole.collect()}
    assert got.keys() == want.keys() and got
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
    # Overlaps inside a group count once: the union is never more than the summed rows.
    summed = {(r.adb, r.rp): r.s for r in rows.groupBy("adb", "rp").agg(F.sum("area").alias("s")).collect()}
    assert all(got[k] <= summed[k] * (1 + 1e-9) for k in got)


def test_update_window_equals_the_cellwise_maximum(gs, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.ix, r.iy): r.depth for r in rasters.update_window(gs, root).collect()}
    base = rasters.mosaic_rows(gs, root).select("ix", "iy", "depth")
    patch = rasters.patch_cells(gs, root).select("ix", "iy", "depth")
    want = {(r.ix, r.iy): r.d for r in base.unionByName(patch).groupBy("ix", "iy").agg(F.max("depth").alias("d")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in got)
    # A second run rewrites the touched chunks again and gives the same cells.
    again = {(r.ix, r.iy): r.depth for r in rasters.update_window(gs, root).collect()}
    assert again == got


def test_target_grids_enclose_their_sources(gs, root):
    grids = rasters.plan_target_grids(gs, root)
    files = read_table(gs, root, "raster_files")
    corners = files.select(
        "file_id",
        F.explode(
            F.array(
                F.array(F.col("x0"), F.col("y0")),
                F.array(F.col("x0") + F.col("width") * F.col("res_x"), F.col("y0")),
                F.array(F.col("x0"), F.col("y0") - F.col("height") * F.col("res_y")),
                F.array(F.col("x0") + F.col("width") * F.col("res_x"), F.col("y0") - F.col("height") * F.col("res_y")),
            )
        ).alias("c"),
        "srid",
    ).select("file_id", geo.transform_xy(F.col("c")[0], F.col("c")[1], "srid", F.lit(3035)).alias("t"))
    rows = corners.join(grids, "file_id").collect()
    assert rows
    for r in rows:
        assert r.t_x0 - 1e-6 <= r.t[0] <= r.t_x0 + r.t_width * r.res + 1e-6
        assert r.t_y0 - r.t_height * r.res - 1e-6 <= r.t[1] <= r.t_y0 + 1e-6
