"""Raster operators over stored blocks, pixels and lattice cells.

A raster arrives as blocks: ``cells`` arrays of ``block_size``² float values,
row-major, keyed by ``(file_id, band, bx, by)``. Counts, per-cell rewrites, tiling
and warping work on whole blocks; mosaicking and patching use one row per valid cell so Spark can shuffle them by
target key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.session import prepare

NODATA = -9999.0


def grids(files: DataFrame) -> DataFrame:
    """Per-file grid description with the effective nodata value (-9999 when undeclared)."""
    return files.select(
        "file_id",
        "path",
        "collection",
        "srid",
        "x0",
        "y0",
        "res_x",
        "res_y",
        "width",
        "height",
        "bands",
        F.coalesce(F.col("nodata"), F.lit(NODATA)).alias("nodata"),
        "block_size",
    )


def unique_blocks(blocks: DataFrame) -> DataFrame:
    """Stored blocks with exact copies removed (copies share the block key)."""
    return blocks.dropDuplicates(["file_id", "band", "bx", "by"])


def _pixel_x(i: Column) -> Column:
    return F.col("bx").cast("long") * F.col("block_size") + F.pmod(i, F.col("block_size"))


def _pixel_y(i: Column) -> Column:
    return F.col("by").cast("long") * F.col("block_size") + F.floor(i / F.col("block_size"))


def cell_is_valid(x: Column, i: Column) -> Column:
    """A stored cell is valid unless it is padding, NaN or the file's nodata value.

    Used inside array functions over a block joined to its grid, with ``i`` the
    cell's index in the block.
    """
    return (
        (_pixel_x(i) < F.col("width"))
        & (_pixel_y(i) < F.col("height"))
        & ~F.isnan(x)
        & (x.cast("double") != F.col("nodata"))
    )


def blocks_with_grid(blocks: DataFrame, files: DataFrame, band: int | None = None) -> DataFrame:
    """Unique blocks joined to their file's grid; optionally one band only."""
    b = blocks if band is None else blocks.where(F.col("band") == band)
    return unique_blocks(b).join(grids(files), "file_id")


def valid_pixels(
    blocks: DataFrame, files: DataFrame, band: int | None = None, window: tuple[int, int, int, int] | None = None
) -> DataFrame:
    """One row per valid pixel: ``file_id, band, px, py, depth``.

    With ``window`` = ``(col_off, row_off, width, height)`` only blocks that overlap
    it are decoded.
    """
    bg = blocks_with_grid(blocks, files, band)
    if window is not None:
        c0, r0, w, h = window
        bs = F.col("block_size")
        bg = bg.where(
            (F.col("bx") * bs <= c0 + w - 1)
            & ((F.col("bx") + 1) * bs > c0)
            & (F.col("by") * bs <= r0 + h - 1)
            & ((F.col("by") + 1) * bs > r0)
        )
    e = bg.select(
        "file_id", "band", "bx", "by", "block_size", "width", "height", "nodata", F.posexplode("cells").alias("i", "depth")
    )
    return e.where(cell_is_valid(F.col("depth"), F.col("i"))).select(
        "file_id",
        "band",
        _pixel_x(F.col("i")).alias("px"),
        _pixel_y(F.col("i")).alias("py"),
        "depth",
    )


def normalized_blocks(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Blocks with every missing cell (padding, NaN, nodata) set to -9999, and the valid count."""
    bg = blocks_with_grid(blocks, files)
    cells = F.transform("cells", lambda x, i: F.when(cell_is_valid(x, i), x).otherwise(F.lit(NODATA).cast("float")))
    valid = F.size(F.filter("cells", lambda x, i: cell_is_valid(x, i)))
    return bg.select("file_id", "band", "bx", "by", cells.alias("cells"), valid.cast("int").alias("n_valid"))


def tile_counts(
    blocks: DataFrame, files: DataFrame, size: int | Column, band: int | None = None, origin: tuple | None = None, height: int | Column | None = None
) -> DataFrame:
    """Valid pixels per tile of ``size`` by ``height`` pixels (square by default), counted on whole blocks.

    Each block is paired with the few tiles it overlaps and counts its valid cells
    in each with an array filter, so no pixel rows are made. ``origin`` optionally
    names columns ``(col_off, row_off)`` that tile positions are relative to.
    Returns ``file_id, band, tx, ty, n_valid`` (tiles with no valid cell omitted).
    """
    bg = blocks_with_grid(blocks, files, band)
    s = size if isinstance(size, Column) else F.lit(int(size))
    sh = s if height is None else (height if isinstance(height, Column) else F.lit(int(height)))
    ox = F.lit(0) if origin is None else F.col(origin[0])
    oy = F.lit(0) if origin is None else F.col(origin[1])
    x0 = F.col("bx").cast("long") * F.col("block_size") - ox
    y0 = F.col("by").cast("long") * F.col("block_size") - oy
    with_tiles = bg.withColumn("tx", F.explode(F.sequence(F.floor(x0 / s), F.floor((x0 + F.col("block_size") - 1) / s))))
    with_tiles = with_tiles.withColumn("ty", F.explode(F.sequence(F.floor(y0 / sh), F.floor((y0 + F.col("block_size") - 1) / sh))))

    def in_tile(x: Column, i: Column) -> Column:
        return (
            cell_is_valid(x, i)
            & (F.floor((_pixel_x(i) - ox) / s) == F.col("tx"))
            & (F.floor((_pixel_y(i) - oy) / sh) == F.col("ty"))
            & (_pixel_x(i) >= ox)
            & (_pixel_y(i) >= oy)
        )

    counted = with_tiles.select("file_id", "band", "tx", "ty", F.size(F.filter("cells", in_tile)).alias("n"))
    return counted.groupBy("file_id", "band", "tx", "ty").agg(F.sum("n").cast("int").alias("n_valid")).where(
        F.col("n_valid") > 0
    )


def block_tiles(
    blocks: DataFrame,
    files: DataFrame,
    width: int,
    height: int | None = None,
    chunk: int = 0,
    keys: tuple[str, ...] = ("file_id", "band"),
) -> DataFrame:
    """Tiles of ``width`` by ``height`` pixels (square by default), made of whole pieces of blocks.

    Each block is cut along the tiles it overlaps, and a tile is put together from its
    pieces, so no pixel travels on its own. With ``chunk`` tiles are counted within
    square loading chunks, x as the outer loop (``chunk_id = ix * ceil(height / chunk) + iy``).
    Tiles of ``files`` with equal ``keys`` are laid on each other and the largest depth counts,
    so exact copies of a block change nothing. Missing cells are NULL and tiles
    without a valid one are omitted. Returns ``keys, [chunk_id,] tx, ty, n_valid, cells``.
    """
    prepare(files.sparkSession)
    size = [F.lit(int(width)), F.lit(int(height or width))]
    extra = [k for k in keys if k not in ("file_id", "band")]
    b = blocks.join(grids(files), "file_id")
    if extra:
        b = b.join(files.select("file_id", *extra), "file_id")
    grid = F.struct("bx", "by", "block_size", "width", "height", "nodata")
    cut = b.select(*keys, F.ceil(F.col("height") / (chunk or 1)).alias("_ny"), F.explode(geo.cut_block("cells", grid, F.lit(int(chunk)), *size)).alias("p"))
    number = [(F.col("p.cx") * F.col("_ny") + F.col("p.cy")).cast("bigint").alias("chunk_id")] if chunk else []
    piece = F.struct("p.left", "p.top", "p.across", "p.cells").alias("piece")
    cut = cut.select(*keys, *number, "p.tx", "p.ty", piece)
    place = [c for c in cut.columns if c != "piece"]
    tiles = cut.groupBy(*place).agg(F.collect_list("piece").alias("pieces"))
    return tiles.select(*place, geo.join_pieces("pieces", *size).alias("t")).select(*place, "t.n_valid", "t.cells")


def assemble_tiles(pixels: DataFrame, size: int, height: int | None = None, keys: tuple[str, ...] = ("file_id", "band")) -> DataFrame:
    """Tiles of ``size`` by ``height`` pixels (square by default) from valid pixel rows.

    A tile holds at most ``size * height`` pixels, so each group is bounded. Missing
    cells are NULL. Returns ``keys, tx, ty, n_valid, cells``.
    """
    prepare(pixels.sparkSession)
    tw = int(size)
    th = int(height or size)
    p = pixels.select(
        *keys,
        F.floor(F.col("px") / tw).alias("tx"),
        F.floor(F.col("py") / th).alias("ty"),
        (F.pmod(F.col("py"), F.lit(th)) * tw + F.pmod(F.col("px"), F.lit(tw))).cast("int").alias("pos"),
        "depth",
    )
    g = p.groupBy(*keys, "tx", "ty").agg(F.collect_list("pos").alias("pos"), F.collect_list("depth").alias("val"))
    t = g.select(*keys, "tx", "ty", geo.place_cells("pos", "val", F.lit(tw * th)).alias("t"))
    return t.select(*keys, "tx", "ty", "t.n_valid", "t.cells")


# ------------------------------------------------------------------ warping


def blocks_with_border(blocks: DataFrame, files: DataFrame, band: int = 1) -> DataFrame:
    """Blocks of ``band`` with the pixels that follow their last column and row.

    Each block sends its first column to the block on its left, its first row to the one
    above and its first pixel to the one between; a block that is not stored but has such
    neighbours appears without ``cells``. Returns the columns of :func:`grids` with ``bx, by,
    cells, right, below, corner``. Exact copies of a block count once.
    """
    n = F.col("block_size")
    b = blocks.where(F.col("band") == band).join(files.select("file_id", "block_size").distinct(), "file_id")

    def piece(left: int, up: int, **parts: Column) -> Column:
        types = {"cells": "array<float>", "right": "array<float>", "below": "array<float>", "corner": "float"}
        values = [parts.get(name, F.lit(None)).cast(t).alias(name) for name, t in types.items()]
        return F.struct((F.col("bx") - left).alias("bx"), (F.col("by") - up).alias("by"), *values)

    pieces = F.array(
        piece(0, 0, cells=F.col("cells")),
        piece(1, 0, right=F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.get("cells", i * n))),
        piece(0, 1, below=F.slice("cells", F.lit(1), n)),
        piece(1, 1, corner=F.get("cells", F.lit(0))),
    )
    p = b.select("file_id", F.explode(pieces).alias("p")).select("file_id", "p.*")
    whole = p.groupBy("file_id", "bx", "by").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("cells", "right", "below", "corner")])
    return whole.join(grids(files), "file_id")


def warp_bilinear(blocks: DataFrame, files: DataFrame, res: float = 5.0, target_srid: int = 3035, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resample band 1 of ``files`` onto the ``res`` lattice of ``target_srid`` by bilinear weights.

    Lattice cell ``(ix, iy)`` covers ``[res*ix, res*ix+res) x [res*iy, res*iy+res)``.
    Its centre is taken to the source CRS and pixel space; the four pixels around it
    get bilinear weights and the value is the weighted mean over the valid ones.

    Whole blocks are shuffled once, to meet the border pixels of their neighbours; then each
    is resampled on its own, so no pixel or cell is shuffled. All lattice cells of one block
    are in memory together. Returns ``file_id, ix, iy, depth`` and the columns ``keep`` of ``files``.
    """
    b = blocks_with_border(blocks, files)
    grid = F.struct("bx", "by", "block_size", "width", "height", "nodata", "srid", "x0", "y0", "res_x", "res_y")
    tile = geo.warp_block("cells", "right", "below", "corner", grid, F.lit(float(res)), F.lit(int(target_srid)))
    t = b.select("file_id", tile.alias("t"))
    if keep:
        t = t.join(files.select("file_id", *keep), "file_id")
    cells = t.select("file_id", *keep, "t.ix0", "t.iy0", "t.across", F.posexplode("t.cells").alias("i", "depth")).where(~F.isnan("depth"))
    ix = F.col("ix0") + F.pmod("i", "across")
    iy = F.col("iy0") + F.floor(F.col("i") / F.col("across"))
    return cells.select("file_id", ix.alias("ix"), iy.alias("iy"), "depth", *keep)


def mosaic_last(warped: DataFrame, order: str = "position") -> DataFrame:
    """One value per lattice cell: that of the source with the largest ``order`` that has one.

    ``order`` is a number, so Spark can combine cells by hash before it shuffles them.
    """
    last = [F.max_by(c, F.col(order)).alias(c) for c in ("depth", "file_id")]
    return warped.groupBy("ix", "iy").agg(*last)


def lattice_blocks(df: DataFrame, size: int, ix: str = "ix", iy: str = "iy") -> DataFrame:
    """Adds ``cbx, cby``: the block of ``size`` lattice cells a cell falls in."""
    return df.withColumn("cbx", F.floor(F.col(ix) / size)).withColumn("cby", F.floor(F.col(iy) / size))


def cells_in_windows(cells: DataFrame, windows: DataFrame, size: int = 256) -> DataFrame:
    """Lattice cells that fall inside each window, found with an equi-join on coarse blocks.

    ``windows`` has ``file_id, ix_min, ix_max, iy_min, iy_max`` (inclusive). Each
    window is exploded to the coarse blocks it covers; each cell has one block.
    Returns the cell columns plus the window's ``file_id``.
    """
    s = F.lit(int(size))
    w = windows.withColumn("cbx", F.explode(F.sequence(F.floor(F.col("ix_min") / s), F.floor(F.col("ix_max") / s)))).withColumn(
        "cby", F.explode(F.sequence(F.floor(F.col("iy_min") / s), F.floor(F.col("iy_max") / s)))
    )
    c = lattice_blocks(cells, int(size))
    inside = (
        (F.col("ix") >= F.col("ix_min"))
        & (F.col("ix") <= F.col("ix_max"))
        & (F.col("iy") >= F.col("iy_min"))
        & (F.col("iy") <= F.col("iy_max"))
    )
    return c.join(w, ["cbx", "cby"]).where(inside).drop("cbx", "cby", "ix_min", "ix_max", "iy_min", "iy_max")
