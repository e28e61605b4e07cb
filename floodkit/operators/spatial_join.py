"""Spatial joins as equi-joins on grid cells.

A pure range condition on bounding boxes plans as a nested-loop join. Instead each
box is exploded to the grid cells it covers, the two sides are equi-joined on
``(keys, cell)`` (a shuffle join that AQE can split when a cell is hot), and a pair
is kept only in the cell that holds the lower-left corner of the boxes'
intersection, so every pair appears exactly once without a ``distinct``.

Only ids and boxes travel through that join. Where geometries are compared, they are cut
along a grid first, and each cell gets only the part that lies in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.session import materialize

BOX = ("xmin", "ymin", "xmax", "ymax")


def with_bounds(df: DataFrame, geom: str = "geometry") -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` from the geometry; NULL when empty."""
    b = geo.bounds(geom)
    return df.withColumn("_b", b).select(
        *[c for c in df.columns if c not in BOX],
        F.col("_b")[0].alias("xmin"),
        F.col("_b")[1].alias("ymin"),
        F.col("_b")[2].alias("xmax"),
        F.col("_b")[3].alias("ymax"),
    )


def choose_cell_size(*boxes: DataFrame, quantile: float = 0.5, factor: float = 2.0) -> float:
    """A grid cell size from the distribution of box extents (one number reaches the driver).

    With the cell at about twice the median extent, a typical box covers one to four
    cells; larger boxes cover more cells but stay correct.
    """
    sizes = None
    for b in boxes:
        s = b.select(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")).alias("s")).where(
            F.col("s").isNotNull()
        )
        sizes = s if sizes is None else sizes.unionByName(s)
    q = sizes.approxQuantile("s", [quantile], 0.01) if sizes is not None else []
    size = q[0] * factor if q else 1.0
    return size if size and size > 0 else 1.0


# Rows with equal keys that a row finds in its cell of :func:`grid_side` on average.
ROWS_A_CELL = 64
# Cells that the box of a row covers on average, at most.
CELLS_A_ROW = 4
# Groups of keys with a grid of their own.
KEY_GROUPS = 1 << 16


def _key_group(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group")


def grid_side(*boxes: DataFrame, keys: list[str] | None = None) -> float | DataFrame:
    """Side of the grid squares in which geometries are cut and compared.

    Only rows with equal ``keys`` are compared, so with ``keys`` the sides are a small table of
    ``_group, side``, as one layer may have many small outlines and another a few large ones.

    On average, a row shares its square with about ``ROWS_A_CELL`` others, whatever their
    number. A square is no smaller than twice the median extent, so that most rows lie in one to four,
    and large enough that few very long rows do not fall into more parts than there are rows.
    """
    keys = list(keys or [])
    b = boxes[0].select(*keys, *BOX)
    for more in boxes[1:]:
        b = b.unionByName(more.select(*keys, *BOX))
    width, height = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    group = _key_group(keys) if keys else F.lit(0).alias("_group")
    b = b.where(F.col("xmin").isNotNull()).select(*keys, group, "xmin", "ymin", F.greatest(width, height).alias("s"), (width * height).alias("a"))
    sizes = b.groupBy("_group").agg(F.percentile_approx("s", 0.5, 1000).alias("median"), F.sqrt(F.avg("a") / CELLS_A_ROW).alias("least"))
    # Counted in small squares, so that far outliers and gaps do not matter.
    small = F.when(F.col("median") > 0, 4 * F.col("median")).otherwise(1.0)
    if keys:
        sizes = materialize(sizes.withColumn("small", small))
        b = b.join(F.broadcast(sizes.select("_group", "small")), "_group")
    else:
        found = sizes.withColumn("small", small).first()
        if found is None:
            return 1.0
        b = b.withColumn("small", F.lit(found["small"]))
    counts = b.groupBy("_group", *keys, F.floor(F.col("xmin") / F.col("small")), F.floor(F.col("ymin") / F.col("small"))).count()
    n = F.col("count").cast("double")
    together = counts.groupBy("_group").agg((F.sum(n * n) / F.sum(n)).alias("together"))
    if not keys:
        return max(found["small"] * (ROWS_A_CELL / together.first()["together"]) ** 0.5, 2 * found["median"], found["least"])
    side = F.greatest(F.col("small") * F.sqrt(ROWS_A_CELL / F.col("together")), 2 * F.col("median"), F.col("least"))
    return materialize(sizes.join(together, "_group").select("_group", side.alias("side")))


def cell_parts(df: DataFrame, keys: list[str], row_id: str, geom: str, grid: float | DataFrame, edges: bool = False) -> DataFrame:
    """``keys, row_id, gx, gy, part``: each geometry cut along the square ``grid`` of :func:`grid_side`.

    ``grid`` is the side, or its table for the same ``keys``. See
    :func:`floodkit.functions.geo.cell_parts` for ``edges``.
    """
    side = F.lit(float(grid)) if not isinstance(grid, DataFrame) else F.col("side")
    if isinstance(grid, DataFrame):
        df = df.select(*keys, row_id, geom, _key_group(keys)).join(F.broadcast(grid), "_group")
    parts = df.select(*keys, row_id, F.explode(geo.cell_parts(geom, side, edges)).alias("_p"))
    return parts.select(*keys, row_id, "_p.gx", "_p.gy", "_p.part")


MAX_LEVEL = 40
FINE_LEVELS = 3


def _level(prefix: str, cell: float) -> Column:
    """Grid level of a box: the smallest ``L`` with both sides at most ``2**FINE_LEVELS`` cells of ``cell * 2**L``.

    A box so covers at most 81 cells at its level.
    """
    size = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
    lvl = F.coalesce(F.ceil(F.log2(size / F.lit(float(cell)))), F.lit(0)) - FINE_LEVELS
    return F.least(F.greatest(F.lit(0), lvl), F.lit(MAX_LEVEL)).cast("int")


def _own_cells(df: DataFrame, prefix: str, cell: float, levels: list[int] | None = None) -> DataFrame:
    """Each box with the cells it covers at its own level."""
    s = F.lit(float(cell)) * F.pow(F.lit(2.0), F.col(f"{prefix}lvl"))
    out = df.withColumn("lvl", F.col(f"{prefix}lvl"))
    out = out.withColumn("cx", F.explode(F.sequence(F.floor(F.col(f"{prefix}xmin") / s), F.floor(F.col(f"{prefix}xmax") / s))))
    return out.withColumn("cy", F.explode(F.sequence(F.floor(F.col(f"{prefix}ymin") / s), F.floor(F.col(f"{prefix}ymax") / s))))


def _cells(df: DataFrame, prefix: str, cell: float, levels: list[int], occupied: DataFrame | None) -> DataFrame:
    """Each box's cells at its own level, plus its cells at coarser levels that hold a box of that level.

    A coarser cell no box lives in can pair with nothing, so listing a box there
    would only add rows to the join.
    """
    own = _own_cells(df, prefix, cell)
    coarser = [x for x in levels if x > 0]
    if not coarser or occupied is None:
        return own
    lv = F.filter(F.array(*[F.lit(int(x)) for x in coarser]), lambda x: x > F.col(f"{prefix}lvl"))
    up = df.withColumn("lvl", F.explode(lv))
    s = F.lit(float(cell)) * F.pow(F.lit(2.0), F.col("lvl"))
    up = up.withColumn("cx", F.explode(F.sequence(F.floor(F.col(f"{prefix}xmin") / s), F.floor(F.col(f"{prefix}xmax") / s))))
    up = up.withColumn("cy", F.explode(F.sequence(F.floor(F.col(f"{prefix}ymin") / s), F.floor(F.col(f"{prefix}ymax") / s))))
    up = up.join(occupied, ["lvl", "cx", "cy"], "left_semi")
    return own.unionByName(up)


def box_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: list[str],
    left_id: str,
    right_id: str,
    cell: float,
    extra=None,
    carry: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """All pairs whose closed boxes meet, with equal ``keys``.

    ``left`` has ``keys, left_id, xmin..ymax``; ``right`` has ``keys, right_id,
    xmin..ymax``. Rows with a NULL box take no part. ``extra`` is an optional
    condition over the columns ``l_*`` and ``r_*`` (for example an id order);
    ``carry`` names further columns of both sides that it may use.
    Returns ``keys, left_id (as l_id), right_id (as r_id)`` and the ``l_*`` and ``r_*``
    columns named in ``keep``.

    The grid has levels: cell side ``cell * 2**L``. Each long box sits at the level
    where it covers at most 81 cells, and every box is also listed in the
    coarser cells where a long box sits, so a long river costs a few rows per level instead of one row per fine
    cell. In a cell, the boxes that sit there are joined with all listed ones, but those that
    are only listed are not joined with each other. A pair is kept only in the
    cell holding the lower-left corner of the boxes' overlap, so it appears once.
    """
    carry = list(carry or [])
    lsel = left.select(
        *[F.col(k).alias(f"l_{k}") for k in keys],
        F.col(left_id).alias("l_id"),
        *[F.col(b).alias(f"l_{b}") for b in BOX],
        *[F.col(c).alias(f"l_{c}") for c in carry],
    ).where(F.col("l_xmin").isNotNull())
    rsel = right.select(
        *[F.col(k).alias(f"r_{k}") for k in keys],
        F.col(right_id).alias("r_id"),
        *[F.col(b).alias(f"r_{b}") for b in BOX],
        *[F.col(c).alias(f"r_{c}") for c in carry],
    ).where(F.col("r_xmin").isNotNull())
    c = float(cell)
    lsel = lsel.withColumn("l_lvl", _level("l_", c))
    rsel = rsel.withColumn("r_lvl", _level("r_", c))
    # The levels in use: at most MAX_LEVEL + 1 small integers reach the driver.
    present = lsel.select(F.col("l_lvl").alias("v")).unionByName(rsel.select(F.col("r_lvl").alias("v")))
    levels = sorted(r[0] for r in present.distinct().collect()) or [0]
    occupied = None
    if any(x > 0 for x in levels):
        # Coarse cells that hold a long box: a few per long box, whatever the data size.
        occupied = (
            _own_cells(lsel.where(F.col("l_lvl") > 0), "l_", c, levels).select("lvl", "cx", "cy")
            .unionByName(_own_cells(rsel.where(F.col("r_lvl") > 0), "r_", c, levels).select("lvl", "cx", "cy"))
            .distinct()
        )
    lc = _cells(lsel, "l_", c, levels, occupied)
    rc = _cells(rsel, "r_", c, levels, occupied)

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.withColumnsRenamed({c: f"_{c}" for c in ("lvl", "cx", "cy")})
        same = [("lvl", "_lvl"), ("cx", "_cx"), ("cy", "_cy"), *[(f"l_{k}", f"r_{k}") for k in keys]]
        return a.join(b, [F.col(x) == F.col(y) for x, y in same])

    joined = meet(lc.where("lvl = l_lvl"), rc)
    if len(levels) > 1:
        joined = joined.unionByName(meet(lc.where("lvl > l_lvl"), rc.where("lvl = r_lvl")))
    overlap = (
        (F.col("l_xmin") <= F.col("r_xmax"))
        & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax"))
        & (F.col("r_ymin") <= F.col("l_ymax"))
    )
    s = F.lit(c) * F.pow(F.lit(2.0), F.col("lvl"))
    owner = (F.floor(F.greatest(F.col("l_xmin"), F.col("r_xmin")) / s) == F.col("cx")) & (
        F.floor(F.greatest(F.col("l_ymin"), F.col("r_ymin")) / s) == F.col("cy")
    )
    cond2 = overlap & owner
    if extra is not None:
        cond2 = cond2 & extra
    return joined.where(cond2).select(*[F.col(f"l_{k}").alias(k) for k in keys], "l_id", "r_id", *(keep or []))


def intersecting_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: list[str],
    left_id: str = "fid",
    right_id: str = "fid",
    geom: str = "geometry",
    cell: float | DataFrame | None = None,
    extra=None,
) -> DataFrame:
    """Pairs whose geometries share at least one point (touching included).

    Both inputs carry ``keys, id, geometry, xmin..ymax``; ``(keys, id)`` must be
    unique on each side. ``extra`` is an optional condition over ``l_id`` and ``r_id``.
    Returns ``keys, l_id, r_id``.

    Geometries are cut along a grid and compared cell by cell, so a long river is not
    copied whole to each of its neighbours.
    """
    grid = cell if cell is not None else grid_side(left, right, keys=keys)

    def parts(df: DataFrame, row_id: str, side: str) -> DataFrame:
        p = with_bounds(cell_parts(df, keys, row_id, geom, grid, edges=True), "part")
        return p.select(*keys, "gx", "gy", *[F.col(c).alias(f"{side}_{n}") for c, n in ((row_id, "id"), ("part", "part"), *zip(BOX, BOX))])

    near = (
        (F.col("l_xmin") <= F.col("r_xmax"))
        & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax"))
        & (F.col("r_ymin") <= F.col("l_ymax"))
    )
    if extra is not None:
        near = near & extra
    pairs = parts(left, left_id, "l").join(parts(right, right_id, "r"), [*keys, "gx", "gy"]).where(near)
    return pairs.where(geo.intersects("l_part", "r_part")).select(*keys, "l_id", "r_id").distinct()
