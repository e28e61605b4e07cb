"""Water-depth raster jobs: inventory, decoding, tiling, warping, mosaicking and patching.

The lattice is the common 5 m grid of EPSG:3035: cell ``(ix, iy)`` covers
``x in [5 ix, 5 ix + 5)`` and ``y in [5 iy, 5 iy + 5)``. Warped rasters, the
mosaic and the patched mosaic are all sets of lattice cells, so combining them
is a join or an aggregation on ``(ix, iy)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.operators.batches import run_in_batches
from floodkit.operators.ranking import with_positions
from floodkit.operators.raster import (
    NODATA,
    assemble_tiles,
    block_tiles,
    cells_in_windows,
    grids,
    mosaic_last,
    normalized_blocks,
    tile_counts,
    unique_blocks,
    valid_pixels,
    warp_bilinear,
)
from floodkit.session import checkpoint_dir, materialize, output_dir, prepare
from floodkit.sources.sinks import path_exists, read_dataset, write_and_read, write_dataset
from floodkit.sources.tables import read_table

LATTICE_RES = 5.0
LATTICE_SRID = 3035
BASE_ORIGIN = (4000000.0, 3000000.0)
SCENARIOS = ("pgra_l", "pgra_m", "pgra_h")
PATCHES = "local_patch"
CHUNK = 2000
TILE = 128
# Cells along the squares in which rasters near a patch are looked up.
WINDOW_CHUNK = 500
# Sources warped before they are recorded as finished.
FILES_AT_ONCE = 64
WARPED_ROOT = "/data/pgra27_3035"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raster_files")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depth_blocks")


# ------------------------------------------------------------------ inventory


def list_raster_files(spark: SparkSession, root: str, folder: str = "/data/pgra27/pgra_l") -> DataFrame:
    """Rasters directly inside ``folder`` whose name ends in ``.tif`` (case-sensitive)."""
    f = _files(spark, root)
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    inside = F.col("path").startswith(prefix) & ~name.contains("/") & name.endswith(".tif")
    return f.where(inside).select(
        "path",
        name.alias("name"),
        F.regexp_replace(name, r"\.tif$", "").alias("stem"),
        "length",
        "file_id",
    )


def scan_raster_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Grid, extent, order within its collection and stored block count of every raster."""
    g = grids(_files(spark, root))
    n = unique_blocks(_blocks(spark, root).select("file_id", "band", "bx", "by")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_blocks")
    )
    # One row per file: the listing is file metadata, not raster data.
    order = F.rank().over(Window.partitionBy("collection").orderBy("path"))
    return g.join(n, "file_id", "left").select(
        F.col("file_id").alias("raster_id"),
        "collection",
        "srid",
        "x0",
        "y0",
        "res_x",
        "res_y",
        "width",
        "height",
        "bands",
        "nodata",
        F.col("x0").alias("xmin"),
        (F.col("y0") - F.col("height") * F.col("res_y")).alias("ymin"),
        (F.col("x0") + F.col("width") * F.col("res_x")).alias("xmax"),
        F.col("y0").alias("ymax"),
        order.cast("int").alias("source_order"),
        F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
    )


def decode_raster_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every valid pixel of every file and band."""
    return valid_pixels(_blocks(spark, root), _files(spark, root))


def normalize_nodata(spark: SparkSession, root: str) -> DataFrame:
    """Every stored block with missing cells rewritten to -9999, and its valid count."""
    return normalized_blocks(_blocks(spark, root), _files(spark, root))


def check_grid_alignment(
    spark: SparkSession, root: str, origin: tuple[float, float] = BASE_ORIGIN, res: float = LATTICE_RES, srid: int = LATTICE_SRID
) -> DataFrame:
    """Whether each raster sits on the base grid, with pixel offsets and the looser relative test."""
    f = _files(spark, root)
    dx = (F.col("x0") - F.lit(origin[0])) / F.col("res_x")
    dy = (F.lit(origin[1]) - F.col("y0")) / F.col("res_y")
    f = f.select("file_id", "srid", "res_x", "res_y", dx.alias("dx"), dy.alias("dy"))
    same = (F.col("srid") == srid) & (F.col("res_x") == res) & (F.col("res_y") == res)

    def whole(d: str) -> F.Column:
        return F.abs(F.col(d) - F.bround(d)) <= F.lit(1e-6)

    def close(d: str) -> F.Column:
        return F.abs(F.col(d) - F.bround(d)) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(F.bround(d))

    return f.select(
        "file_id",
        "srid",
        "res_x",
        "dx",
        "dy",
        (same & whole("dx") & whole("dy")).alias("aligned"),
        (same & close("dx") & close("dy")).alias("ref_aligned"),
    )


def bounds_to_window(
    spark: SparkSession, root: str, origin: tuple[float, float] = BASE_ORIGIN, res: float = LATTICE_RES
) -> DataFrame:
    """Each local patch's extent as a window of the base grid (offsets down, lengths to nearest)."""
    f = _files(spark, root).where(F.col("collection") == PATCHES)
    xmax = F.col("x0") + F.col("width") * F.col("res_x")
    ymin = F.col("y0") - F.col("height") * F.col("res_y")
    return f.select(
        "file_id",
        F.floor((F.col("x0") - F.lit(origin[0])) / res).cast("bigint").alias("col_off"),
        F.floor((F.lit(origin[1]) - F.col("y0")) / res).cast("bigint").alias("row_off"),
        F.floor((xmax - F.col("x0")) / res + 0.5).cast("bigint").alias("w"),
        F.floor((F.col("y0") - ymin) / res + 0.5).cast("bigint").alias("h"),
    )


def read_window(spark: SparkSession, root: str, window: tuple[int, int, int, int] = (16, 16, 64, 48), band: int = 1) -> DataFrame:
    """Valid pixels of every file inside a pixel window, with window-relative positions."""
    col_off, row_off, width, height = window
    p = valid_pixels(_blocks(spark, root), _files(spark, root), band, window=window)
    p = p.where(F.col("px").between(col_off, col_off + width - 1) & F.col("py").between(row_off, row_off + height - 1))
    return p.select("file_id", (F.col("px") - col_off).alias("wx"), (F.col("py") - row_off).alias("wy"), "depth")


def plan_chunks(spark: SparkSession, root: str, size: int = CHUNK) -> DataFrame:
    """Square loading windows of ``size`` pixels per raster, x as the outer loop."""
    f = _files(spark, root)
    nx = F.ceil(F.col("width") / size)
    ny = F.ceil(F.col("height") / size)
    c = f.select("file_id", "width", "height", ny.alias("ny"), F.explode(F.sequence(F.lit(0), nx - 1)).alias("ix"))
    c = c.withColumn("iy", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)))
    col_off = F.col("ix") * size
    row_off = F.col("iy") * size
    return c.select(
        "file_id",
        (F.col("ix") * F.col("ny") + F.col("iy")).cast("bigint").alias("chunk_id"),
        col_off.cast("bigint").alias("col_off"),
        row_off.cast("bigint").alias("row_off"),
        F.least(F.lit(size), F.col("width") - col_off).cast("bigint").alias("w"),
        F.least(F.lit(size), F.col("height") - row_off).cast("bigint").alias("h"),
    )


def retile(spark: SparkSession, root: str, size: int = TILE) -> DataFrame:
    """Valid pixels regrouped into square tiles of ``size`` pixels; empty tiles omitted."""
    return block_tiles(_blocks(spark, root), _files(spark, root), size)


def tile_footprints_of(counts: DataFrame, files: DataFrame, size: int) -> DataFrame:
    """Map extent of each tile, clipped to its raster."""
    g = grids(files)
    t = F.lit(int(size))
    x_end = F.least((F.col("tx") + 1) * t, F.col("width"))
    y_end = F.least((F.col("ty") + 1) * t, F.col("height"))
    return counts.join(g, "file_id").select(
        "file_id",
        "band",
        "tx",
        "ty",
        "srid",
        "n_valid",
        (F.col("x0") + F.col("tx") * t * F.col("res_x")).alias("xmin"),
        (F.col("y0") - y_end * F.col("res_y")).alias("ymin"),
        (F.col("x0") + x_end * F.col("res_x")).alias("xmax"),
        (F.col("y0") - F.col("ty") * t * F.col("res_y")).alias("ymax"),
    )


def tile_footprints(spark: SparkSession, root: str, size: int = TILE) -> DataFrame:
    """Map extent of every tile holding a valid pixel."""
    counts = tile_counts(_blocks(spark, root), _files(spark, root), size)
    fp = tile_footprints_of(counts, _files(spark, root), size)
    return fp.select("file_id", "band", "tx", "ty", "srid", "xmin", "ymin", "xmax", "ymax")


def check_tile_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Per collection: whether CRS, pixel size, bands and nodata agree, and the overall extent."""
    f = grids(_files(spark, root))
    # NaN equals NaN in Spark grouping and distinct counting.
    out = f.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.countDistinct("srid").alias("n_srid"),
        F.countDistinct("res_x", "res_y").alias("n_res"),
        F.countDistinct("bands").alias("n_bands"),
        F.countDistinct("nodata").alias("n_nodata"),
        F.min("x0").alias("xmin"),
        F.min(F.col("y0") - F.col("height") * F.col("res_y")).alias("ymin"),
        F.max(F.col("x0") + F.col("width") * F.col("res_x")).alias("xmax"),
        F.max("y0").alias("ymax"),
    )
    consistent = (F.col("n_srid") == 1) & (F.col("n_res") == 1) & (F.col("n_bands") == 1) & (F.col("n_nodata") == 1)
    return out.select(
        "collection", "n_files", "n_srid", "n_res", "n_bands", "n_nodata", consistent.alias("consistent"), "xmin", "ymin", "xmax", "ymax"
    )


def write_raster_tiles(spark: SparkSession, root: str, size: int = CHUNK, tile: int = TILE) -> DataFrame:
    """Store valid pixels as tiles cut inside chunks and return one manifest row per chunk.

    Tiles are cut within each chunk (edge tiles of a chunk are smaller), written
    partitioned by file and chunk; chunks without a valid pixel are never written. The
    manifest is counted from the tiles read back.
    """
    checkpoint_dir(spark)
    tiles = block_tiles(_blocks(spark, root), _files(spark, root), tile, chunk=size)
    stored = write_and_read(tiles, output_dir(spark, "raster_tiles", root), ["file_id", "chunk_id"])
    return stored.groupBy("file_id", "band", "chunk_id").agg(
        F.sum("n_valid").alias("n_valid"), F.max(F.array_max("cells")).alias("max_depth")
    )


# ------------------------------------------------------------------ scenarios


def scenario_groups(files: DataFrame) -> DataFrame:
    """L files with the M and H files of the same name and identical grid: ``l_id, m_id, h_id``."""
    grid_cols = ["srid", "x0", "y0", "res_x", "res_y", "width", "height"]

    def companion(kind: str) -> DataFrame:
        return files.where(F.col("collection") == f"pgra_{kind}").select(
            F.col("path").alias(f"{kind}_path"), F.col("file_id").alias(f"{kind}_id"), *[F.col(c).alias(f"{kind}_{c}") for c in grid_cols]
        )

    low = files.where(F.col("collection") == "pgra_l").select(F.col("file_id").alias("l_id"), "path", *grid_cols)
    for kind in ("m", "h"):
        want = F.replace(F.replace(F.col("path"), F.lit("/pgra_l/"), F.lit(f"/pgra_{kind}/")), F.lit("_altezza_l"), F.lit(f"_altezza_{kind}"))
        low = low.withColumn(f"_{kind}", want)
        cond = [low[f"_{kind}"] == F.col(f"{kind}_path")] + [low[c] == F.col(f"{kind}_{c}") for c in grid_cols]
        low = low.join(companion(kind), cond)
    return low.select("l_id", "m_id", "h_id")


def scenario_max(spark: SparkSession, root: str) -> DataFrame:
    """Per complete scenario group and pixel, the largest valid depth of the H, M and L rasters."""
    f = _files(spark, root)
    groups = scenario_groups(f)
    members = groups.select(F.col("l_id").alias("group"), F.explode(F.array("l_id", "m_id", "h_id")).alias("file_id"))
    # The rasters of a group share their grid, so their tiles can be laid on each other.
    b = _blocks(spark, root).where(F.col("band") == 1)
    tiles = block_tiles(b, f.join(members, "file_id"), TILE, keys=("group",))
    cells = tiles.select("group", "tx", "ty", F.posexplode("cells").alias("i", "depth")).where(F.col("depth").isNotNull())
    px, py = F.col("tx") * TILE + F.pmod("i", F.lit(TILE)), F.col("ty") * TILE + F.floor(F.col("i") / TILE)
    return cells.select(F.col("group").alias("file_id"), px.alias("px"), py.alias("py"), "depth")


def max_across_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Each pixel's largest valid depth across the H, M and L rasters of one place."""
    return scenario_max(spark, root)


def scenario_depth_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario group: valid pixels, summed, largest and zero depths of the per-pixel maximum."""
    m = scenario_max(spark, root)
    return m.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum(F.col("depth").cast("double")).alias("sum_depth"),
        F.max("depth").alias("max_depth"),
        F.count_if(F.col("depth") == 0).alias("n_zero"),
    )


# ------------------------------------------------------------------ warping and mosaics


def warped_sources(
    spark: SparkSession, root: str, collections: tuple[str, ...] = SCENARIOS, only: DataFrame | None = None, res: float = LATTICE_RES
) -> DataFrame:
    """Band 1 of every file of ``collections`` warped onto the lattice.

    ``position`` is the file's place in path order. With ``only``, just the files whose
    ``file_id`` it lists are read.
    """
    prepare(spark)
    f = _files(spark, root).where(F.col("collection").isin(*collections))
    if only is not None:
        f = f.join(only, "file_id", "left_semi")
    f = with_positions(f, [F.col("path"), F.col("file_id")])
    return warp_bilinear(_blocks(spark, root), f, res=res, target_srid=LATTICE_SRID, keep=("position",))


def plan_target_grids(spark: SparkSession, root: str, res: float = LATTICE_RES, samples: int = 21) -> DataFrame:
    """Origin and size of each scenario raster's grid once warped to the lattice CRS.

    Points along the four edges of the source extent are projected and their
    envelope gives the target grid.
    """
    prepare(spark)
    f = _files(spark, root).where(F.col("collection").isin(*SCENARIOS))
    x1 = F.col("x0") + F.col("width") * F.col("res_x")
    y1 = F.col("y0") - F.col("height") * F.col("res_y")
    k = F.col("k") / F.lit(samples - 1)
    edges = F.array(
        F.struct((F.col("x0") + (x1 - F.col("x0")) * k).alias("x"), F.col("y0").alias("y")),
        F.struct((F.col("x0") + (x1 - F.col("x0")) * k).alias("x"), y1.alias("y")),
        F.struct(F.col("x0").alias("x"), (y1 + (F.col("y0") - y1) * k).alias("y")),
        F.struct(x1.alias("x"), (y1 + (F.col("y0") - y1) * k).alias("y")),
    )
    pts = f.select("file_id", "srid", "x0", "y0", "width", "height", "res_x", "res_y", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("k"))
    pts = pts.select("file_id", "srid", F.explode(edges).alias("p"))
    t = pts.select("file_id", geo.transform_xy(F.col("p.x"), F.col("p.y"), F.col("srid"), F.lit(LATTICE_SRID)).alias("t"))
    env = t.groupBy("file_id").agg(
        F.min(F.col("t")[0]).alias("minx"), F.max(F.col("t")[0]).alias("maxx"), F.min(F.col("t")[1]).alias("miny"), F.max(F.col("t")[1]).alias("maxy")
    )
    return env.select(
        "file_id",
        F.col("minx").alias("t_x0"),
        F.col("maxy").alias("t_y0"),
        F.ceil((F.col("maxx") - F.col("minx")) / res).cast("bigint").alias("t_width"),
        F.ceil((F.col("maxy") - F.col("miny")) / res).cast("bigint").alias("t_height"),
        F.lit(float(res)).alias("res"),
    )


def warp_bilinear_query(spark: SparkSession, root: str) -> DataFrame:
    """Every scenario raster resampled onto the 5 m lattice by bilinear interpolation."""
    prepare(spark)
    f = _files(spark, root).where(F.col("collection").isin(*SCENARIOS))
    return warp_bilinear(_blocks(spark, root), f, res=LATTICE_RES, target_srid=LATTICE_SRID)


def mosaic_rows(spark: SparkSession, root: str, collection: str = "pgra_l") -> DataFrame:
    """The warped rasters of ``collection`` combined: the last valid source in path order wins."""
    return mosaic_last(warped_sources(spark, root, (collection,)))


def mosaic_rasters(spark: SparkSession, root: str, collection: str = "pgra_l") -> DataFrame:
    """The mosaic of one scenario collection on the lattice."""
    return mosaic_rows(spark, root, collection).select("ix", "iy", "depth", "file_id")


def patch_cells(spark: SparkSession, root: str, aligned_only: bool = False) -> DataFrame:
    """Valid pixels of the local patches placed on the lattice: ``file_id, ix, iy, depth, path``.

    Pixel ``(px, py)`` lands on ``ix = floor(x0 / 5) + px``, ``iy = floor(y0 / 5) - 1 - py``.
    With ``aligned_only`` only patches on the lattice (EPSG:3035, 5 m pixels, origin
    within 1e-6 pixel of a lattice corner) are kept.
    """
    f = _files(spark, root).where(F.col("collection") == PATCHES)
    if aligned_only:
        ok = check_grid_alignment(spark, root, origin=(0.0, 0.0)).where("aligned").select("file_id")
        f = f.join(ok, "file_id", "left_semi")
    p = valid_pixels(_blocks(spark, root), f, band=1)
    place = f.select(
        "file_id",
        "path",
        F.floor(F.bround(F.col("x0") / LATTICE_RES, 6)).alias("cx0") if aligned_only else F.floor(F.col("x0") / LATTICE_RES).alias("cx0"),
        F.floor(F.bround(F.col("y0") / LATTICE_RES, 6)).alias("cy0") if aligned_only else F.floor(F.col("y0") / LATTICE_RES).alias("cy0"),
    )
    return p.join(place, "file_id").select(
        "file_id", (F.col("cx0") + F.col("px")).alias("ix"), (F.col("cy0") - 1 - F.col("py")).alias("iy"), "depth", "path"
    )


def patch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each patch's window on the lattice: ``file_id, ix_min, ix_max, iy_min, iy_max`` (inclusive)."""
    f = _files(spark, root).where(F.col("collection") == PATCHES)
    cx0 = F.floor(F.col("x0") / LATTICE_RES)
    cy0 = F.floor(F.col("y0") / LATTICE_RES)
    return f.select(
        "file_id",
        cx0.alias("ix_min"),
        (cx0 + F.col("width") - 1).alias("ix_max"),
        (cy0 - F.col("height")).alias("iy_min"),
        (cy0 - 1).alias("iy_max"),
        "width",
        "height",
    )


def patch_join(spark: SparkSession, root: str) -> DataFrame:
    """Base mosaic and patch values side by side for every valid cell of every patch window.

    Of the base, only the rasters that come near a window are warped.
    """
    prepare(spark)
    chunks = source_chunks(spark, root, WINDOW_CHUNK)
    near = chunks.where("kind = 'patch'").select("chunk_x", "chunk_y").distinct()
    near = chunks.where("kind = 'base'").join(near, ["chunk_x", "chunk_y"], "left_semi").select("file_id").distinct()
    base = mosaic_last(warped_sources(spark, root, ("pgra_l",), near)).select("ix", "iy", F.col("depth").alias("base"))
    win = patch_windows(spark, root)
    base_in = cells_in_windows(base, win.drop("width", "height"))
    patch = patch_cells(spark, root).select("file_id", "ix", "iy", F.col("depth").alias("patch"))
    return base_in.join(patch, ["file_id", "ix", "iy"], "full")


def patch_max(spark: SparkSession, root: str) -> DataFrame:
    """Each patch merged into the base inside its window: the larger where both are valid."""
    j = patch_join(spark, root)
    origin = F.when(F.col("base").isNotNull() & F.col("patch").isNotNull(), "both").when(F.col("base").isNotNull(), "base").otherwise("patch")
    return j.select("file_id", "ix", "iy", F.greatest("base", "patch").alias("depth"), origin.alias("origin"))


def patch_pixel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per patch: window pixels, cells valid in both rasters and cells valid only in the patch."""
    j = patch_join(spark, root)
    counts = j.groupBy("file_id").agg(
        F.count_if(F.col("base").isNotNull() & F.col("patch").isNotNull()).alias("n_both"),
        F.count_if(F.col("base").isNull() & F.col("patch").isNotNull()).alias("n_only_patch"),
    )
    win = patch_windows(spark, root).select("file_id", (F.col("width") * F.col("height")).alias("n_total"))
    return win.join(counts, "file_id", "left").select(
        "file_id", "n_total", F.coalesce("n_both", F.lit(0)).alias("n_both"), F.coalesce("n_only_patch", F.lit(0)).alias("n_only_patch")
    )


def chunk_of(ix: str = "ix", iy: str = "iy", size: int = CHUNK) -> list:
    """The lattice chunk of a cell: the unit in which the mosaic is stored and rewritten."""
    return [F.floor(F.col(ix) / size).alias("chunk_x"), F.floor(F.col(iy) / size).alias("chunk_y")]


def source_chunks(spark: SparkSession, root: str, size: int = CHUNK) -> DataFrame:
    """The lattice chunks each source may have cells in, with what tells a new version of the source.

    ``kind`` is ``base`` or ``patch``. The extent of a warped source is known from points
    along its edges, so a few cells are added around it.
    """
    f = _files(spark, root).select("file_id", "path", "length", "modified_at")
    around = 8
    g = plan_target_grids(spark, root).join(_files(spark, root).where(F.col("collection") == "pgra_l").select("file_id"), "file_id")
    left, top = F.floor(F.col("t_x0") / LATTICE_RES), F.floor(F.col("t_y0") / LATTICE_RES)
    base = g.select(
        "file_id",
        F.lit("base").alias("kind"),
        (left - around).alias("ix_min"),
        (left + F.col("t_width") + around).alias("ix_max"),
        (top - F.col("t_height") - around).alias("iy_min"),
        (top + around).alias("iy_max"),
    )
    boxes = base.unionByName(patch_windows(spark, root).drop("width", "height").withColumn("kind", F.lit("patch")))
    for axis in ("x", "y"):
        first, last = (F.floor(F.col(f"i{axis}_{end}") / size) for end in ("min", "max"))
        boxes = boxes.withColumn(f"chunk_{axis}", F.explode(F.sequence(first, last)))
    return f.join(boxes, "file_id").select(*f.columns, "kind", "chunk_x", "chunk_y")


def replace_chunks(cells: DataFrame, chunks: DataFrame, store: str) -> None:
    """Write ``cells`` (``ix, iy, depth``) as the new content of ``chunks`` and leave other chunks alone.

    A chunk left without cells gets one row of nulls, which replaces its old content.
    """
    rows = cells.select("ix", "iy", "depth", *chunk_of()).join(chunks, ["chunk_x", "chunk_y"], "left_semi")
    marks = chunks.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("ix", "iy", "depth")], "chunk_x", "chunk_y")
    write_dataset(rows.unionByName(marks), store, ["chunk_x", "chunk_y"], dynamic=True)


def update_window(spark: SparkSession, root: str) -> DataFrame:
    """The full patched mosaic: base cells everywhere, patch windows merged by maximum.

    The base mosaic and the chunks that patches touch are stored apart, beside a listing of
    the sources each chunk was made from. A later run compares the listing with the
    current one and recomputes only those chunks where a raster was added, changed or
    withdrawn, from the rasters that reach them.
    """
    prepare(spark)
    at = output_dir(spark, "patched_mosaic", root)
    now = materialize(source_chunks(spark, root))
    place = ["chunk_x", "chunk_y"]
    changed = now
    if path_exists(spark, f"{at}/sources"):
        # Read before the listing is replaced.
        before = materialize(read_dataset(spark, f"{at}/sources", now))
        changed = now.exceptAll(before).unionByName(before.exceptAll(now))
    changed = materialize(changed.select("kind", *place).distinct())
    touched = now.where("kind = 'patch'").select(*place).distinct()
    old_base = changed.where("kind = 'base'").select(*place)
    old_patched = touched.join(changed.select(*place).distinct(), place, "left_semi")
    if not old_base.isEmpty():
        sources = now.where("kind = 'base'").join(old_base, place, "left_semi").select("file_id").distinct()
        replace_chunks(mosaic_last(warped_sources(spark, root, ("pgra_l",), sources)), old_base, f"{at}/base")
    like = "ix bigint, iy bigint, depth float, chunk_x bigint, chunk_y bigint"
    base = spark.read.schema(like).parquet(f"{at}/base").where(F.col("ix").isNotNull())
    if not old_patched.isEmpty():
        below = base.join(old_patched, place, "left_semi").select("ix", "iy", "depth")
        merged = below.unionByName(patch_cells(spark, root).select("ix", "iy", "depth")).groupBy("ix", "iy").agg(F.max("depth").alias("depth"))
        replace_chunks(merged, old_patched, f"{at}/patched")
    write_dataset(now, f"{at}/sources")
    if touched.isEmpty():
        return base.select("ix", "iy", "depth")
    patched = spark.read.schema(like).parquet(f"{at}/patched").where(F.col("ix").isNotNull())
    rows = base.join(touched, place, "left_anti").unionByName(patched.join(touched, place, "left_semi"))
    return rows.select("ix", "iy", "depth")


def export_tiles(cells: DataFrame, size: int = TILE) -> DataFrame:
    """Lattice cells as square tiles with nodata -9999; tiles without a valid cell are omitted.

    Rows run south, so tile rows count down from the top of the lattice.
    """
    as_pixels = cells.select(F.lit(0).alias("file_id"), F.lit(1).alias("band"), F.col("ix").alias("px"), (-F.col("iy") - 1).alias("py"), "depth")
    filled = F.transform("cells", lambda x: F.coalesce(x, F.lit(NODATA).cast("float")))
    return assemble_tiles(as_pixels, size).select("tx", "ty", "n_valid", filled.alias("cells"))


def tile_cells(tiles: DataFrame, size: int = TILE) -> DataFrame:
    """The valid lattice cells ``ix, iy, depth`` of tiles made by :func:`export_tiles`."""
    c = tiles.select("tx", "ty", F.posexplode("cells").alias("i", "depth")).where(F.col("depth") != NODATA)
    ix = F.col("tx") * size + F.pmod("i", F.lit(size))
    iy = -(F.col("ty") * size + F.floor(F.col("i") / size)) - 1
    return c.select(ix.alias("ix"), iy.alias("iy"), "depth")


def depth_mosaic(spark: SparkSession, root: str, collection: str = "pgra_l") -> DataFrame:
    """Warp, mosaic and patch the low-probability depth rasters; store warped outputs and tiles.

    Writes one warped output per source, an alignment report for the patches (only
    aligned patches are applied), and the patched mosaic as 128-cell tiles with
    nodata -9999 on export, omitting tiles with no valid cell.
    """
    prepare(spark)
    out = output_dir(spark, "depth_mosaic", root)
    warped = write_and_read(warped_sources(spark, root, (collection,)), f"{out}/warped", ["file_id"])
    report = check_grid_alignment(spark, root).join(
        _files(spark, root).where(F.col("collection") == PATCHES).select("file_id"), "file_id", "left_semi"
    )
    write_dataset(report, f"{out}/patch_alignment")
    mosaic = mosaic_last(warped).select("ix", "iy", "depth")
    patch = patch_cells(spark, root, aligned_only=True).select("ix", "iy", "depth")
    cells = mosaic.unionByName(patch).groupBy("ix", "iy").agg(F.max("depth").alias("depth"))
    cells = write_and_read(cells, f"{out}/cells")
    write_dataset(export_tiles(cells), f"{out}/tiles")
    return cells


def expected_outputs(files: DataFrame, res: float = LATTICE_RES) -> DataFrame:
    """The warped output each source should have: ``<stem>_3035_<res>m.tif`` in its collection folder."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    stem = F.regexp_replace(name, r"\.tif$", "")
    r = f"{res:g}"
    expected = F.concat(stem, F.lit(f"_3035_{r}m.tif"))
    return files.select(
        "file_id",
        "path",
        "collection",
        expected.alias("expected_name"),
        F.concat(F.lit(WARPED_ROOT + "/"), F.col("collection"), F.lit("/"), expected).alias("expected_path"),
    )


def find_missing_outputs(spark: SparkSession, root: str, collection: str = "pgra_l", res: float = LATTICE_RES) -> DataFrame:
    """Sources of ``collection`` without a warped output of the expected name (exact match)."""
    f = _files(spark, root).where(F.col("collection") == collection)
    exp = expected_outputs(f, res)
    done = read_table(spark, root, "warped_files").select(F.col("path").alias("expected_path"))
    return exp.join(done, "expected_path", "left_anti").select("file_id", "path", "expected_name")


def resume_warp(spark: SparkSession, root: str, collection: str = "pgra_l", res: float = LATTICE_RES, batch: int = FILES_AT_ONCE) -> DataFrame:
    """Warp only the sources with no output yet and report each one's valid cell count.

    A source counts as done when the delivered listing names its output, or when an
    earlier run of this job recorded it. About ``batch`` sources are written at a time and
    then recorded, so a run that is stopped keeps what it has finished and the next
    one warps only the rest. Each output is written by Spark's commit protocol, so a
    failed write never leaves a partial output under the final name.
    """
    prepare(spark)
    store = output_dir(spark, f"resume_warp/{collection}", root)
    todo = find_missing_outputs(spark, root, collection, res)

    def warp(sources: DataFrame) -> None:
        f = _files(spark, root).join(sources.select("file_id"), "file_id", "left_semi")
        ends = sources.agg(F.min("file_id"), F.max("file_id")).first()
        w = warp_bilinear(_blocks(spark, root).where(F.col("file_id").between(*ends)), f, res=res, target_srid=LATTICE_SRID)
        write_dataset(w.select("ix", "iy", "depth", "file_id"), store, ["file_id"], dynamic=True)

    run_in_batches(todo.select("file_id"), f"{store}_finished", ["file_id"], warp, batch)
    done = spark.read.schema("ix bigint, iy bigint, depth float, file_id bigint").parquet(store)
    counts = done.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_valid"))
    return todo.join(counts, "file_id", "left").select(
        "file_id", F.col("expected_name").alias("out_name"), F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid")
    )


def warp_nearest(spark: SparkSession, root: str, res_deg: float = 5e-5) -> DataFrame:
    """The depth mosaic resampled to longitude/latitude by nearest-neighbour lookup.

    Output cell ``(col, row)`` covers longitude ``[res col, res col + res)`` and
    latitude ``[res row, res row + res)``. Each mosaic cell proposes the output cells
    around its projected centre; an output cell takes the mosaic cell its own centre
    falls in.
    """
    prepare(spark)
    m = mosaic_rows(spark, root).select("ix", "iy", "depth")
    r = F.lit(float(res_deg))
    ll = geo.transform_xy((F.col("ix") + 0.5) * LATTICE_RES, (F.col("iy") + 0.5) * LATTICE_RES, F.lit(LATTICE_SRID), F.lit(4326))
    m = m.withColumn("_ll", ll)
    reach = F.lit(2 * LATTICE_RES / 111000.0 / res_deg + 1)
    m = m.withColumn("col", F.explode(F.sequence(F.floor(F.col("_ll")[0] / r - reach / F.cos(F.radians(F.col("_ll")[1]))), F.floor(F.col("_ll")[0] / r + reach / F.cos(F.radians(F.col("_ll")[1]))))))
    m = m.withColumn("row", F.explode(F.sequence(F.floor(F.col("_ll")[1] / r - reach), F.floor(F.col("_ll")[1] / r + reach))))
    back = geo.transform_xy((F.col("col") + 0.5) * r, (F.col("row") + 0.5) * r, F.lit(4326), F.lit(LATTICE_SRID))
    m = m.withColumn("_b", back)
    hit = (F.floor(F.col("_b")[0] / LATTICE_RES) == F.col("ix")) & (F.floor(F.col("_b")[1] / LATTICE_RES) == F.col("iy"))
    return m.where(hit).select(
        F.col("col").cast("bigint").alias("col"),
        F.col("row").cast("bigint").alias("row"),
        ((F.col("col") + 0.5) * r).alias("lon"),
        ((F.col("row") + 0.5) * r).alias("lat"),
        "depth",
    )


def mask_zeros_outside(spark: SparkSession, root: str, grid_cells: int = 64) -> DataFrame:
    """Local patch pixels with zero depths outside every district turned into nodata (dropped).

    Only zero-depth pixels need the point-in-polygon test. The district union is cut
    into grid pieces, and each such pixel is tested against the one piece of the
    cell its centre falls in (a centre on the boundary counts as inside).
    """
    from floodkit.operators.aggregate import union_by_key
    from floodkit.operators.overlay import mask_pieces

    prepare(spark)
    f = _files(spark, root).where(F.col("collection") == PATCHES)
    p = valid_pixels(_blocks(spark, root), f, band=1).join(f.select("file_id", "x0", "y0", "res_x", "res_y"), "file_id")
    p = p.withColumn("cx", F.col("x0") + (F.col("px") + 0.5) * F.col("res_x")).withColumn(
        "cy", F.col("y0") - (F.col("py") + 0.5) * F.col("res_y")
    )
    d = read_table(spark, root, "district_bounds").select(
        F.lit(1).alias("k"), geo.transform("geometry", F.col("srid"), F.lit(LATTICE_SRID)).alias("geometry")
    )
    land = union_by_key(d, ["k"], "geometry")
    b = land.select(geo.bounds("geometry").alias("b")).first()["b"]
    grid = max(b[2] - b[0], b[3] - b[1]) / grid_cells if b else 1.0
    pieces = mask_pieces(land, mask_key="k", grid=grid).select("gx", "gy", F.col("geometry").alias("piece"))
    g = F.lit(float(grid))
    zeros = p.where(F.col("depth") == 0).withColumn("gx", F.floor(F.col("cx") / g)).withColumn("gy", F.floor(F.col("cy") / g))
    inside = zeros.join(pieces, ["gx", "gy"], "left").where(F.coalesce(geo.covers_point("piece", "cx", "cy"), F.lit(False)))
    keep = p.where(F.col("depth") != 0).select("file_id", "px", "py", "depth")
    return keep.unionByName(inside.select("file_id", "px", "py", "depth"))
