"""Column functions over WKB geometry.

Thin Column wrappers around the ``geo_*`` SQL functions that
:func:`floodkit.session.attach_geo` registers. They run inside the JVM, so they
stay in the same stage as the surrounding projection and never cross to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONAL_TYPES = ("Polygon", "MultiPolygon")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *[_c(c) for c in cols])


def once(value) -> Column:
    """``value`` as a generated column, worked out once per row.

    Spark moves a filter on a projected column below the projection and works the value out
    again there, which doubles the time of costly geometry steps.
    """
    return F.explode(F.array(_c(value)))


def wkb_valid(g) -> Column:
    return _call("geo_wkb_valid", g)


def geom_type(g) -> Column:
    """OGC type name of the stored WKB (Polygon, MultiPolygon, LineString, ...)."""
    return _call("geo_type", g)


def is_empty(g) -> Column:
    return _call("geo_is_empty", g)


def num_points(g) -> Column:
    return _call("geo_num_points", g)


def num_polygons(g) -> Column:
    return _call("geo_num_polygons", g)


def area(g) -> Column:
    """Planar area: exterior rings minus holes, summed over members; 0 for lines."""
    return _call("geo_area", g)


def bounds(g) -> Column:
    """``[xmin, ymin, xmax, ymax]`` of all coordinates, NULL when empty."""
    return _call("geo_bounds", g)


def buffer0(g) -> Column:
    """Zero-distance buffer repair, reduced to its polygonal part."""
    return _call("geo_buffer0", g)


def polygonal(g) -> Column:
    """Polygonal content as Polygon, MultiPolygon or POLYGON EMPTY."""
    return _call("geo_polygonal", g)


def collapse_collection(g) -> Column:
    return _call("geo_collapse_collection", g)


def polygon_parts(g) -> Column:
    return _call("geo_polygon_parts", g)


def intersects(a, b) -> Column:
    return _call("geo_intersects", a, b)


def intersection(a, b) -> Column:
    return _call("geo_intersection", a, b)


def difference(a, b) -> Column:
    return _call("geo_difference", a, b)


def union_all(arr) -> Column:
    """Union of an array column of geometries."""
    return _call("geo_union_all", arr)


def join_parts(arr) -> Column:
    """Union of an array column of polygons that lie side by side, as grid cells cut them."""
    return _call("geo_join_parts", arr)


def union_any(arr) -> Column:
    """Union of an array column of geometries of any dimension."""
    return _call("geo_union_any", arr)


def grid_pieces(g, grid) -> Column:
    """The polygonal pieces of ``g`` in the cells of a square grid of side ``grid``."""
    return _call("geo_grid_pieces", g, grid)


def cell_parts(g, grid, edges: bool = False) -> Column:
    """The parts of ``g`` in the cells of a square grid, as an array of ``(gx, gy, part)``.

    With ``edges`` a part also holds the uncut boundary segments that meet its cell, so
    geometries that only touch do so in some cell; small geometries are then listed whole.
    """
    return _call("geo_cell_parts", g, grid, F.lit(edges))


def trim_in_order(rows) -> Column:
    """For an array of ``(layer, geometry)``, what each keeps beside the earlier ones of other layers.

    Where the layer is NULL, all earlier ones count. NULL where nothing is taken away.
    """
    return _call("geo_trim_in_order", rows)


def clip_box(g, xmin, ymin, xmax, ymax) -> Column:
    return _call("geo_clip_box", g, xmin, ymin, xmax, ymax)


def covers_point(g, x, y) -> Column:
    return _call("geo_covers_point", g, x, y)


def from_wkt(s) -> Column:
    return _call("geo_from_wkt", s)


def to_wkt(g) -> Column:
    return _call("geo_to_wkt", g)


def transform(g, src_srid, dst_srid) -> Column:
    """Transform every vertex between the supported coordinate systems."""
    return _call("geo_transform", g, src_srid, dst_srid)


def transform_xy(x, y, src_srid, dst_srid) -> Column:
    """``[x, y]`` of a point in another coordinate system."""
    return _call("geo_transform_xy", x, y, src_srid, dst_srid)


def cut_block(cells, grid, chunk, width, height) -> Column:
    """One raster block cut along tiles of ``width`` by ``height`` pixels, counted within chunks if ``chunk`` > 0.

    Gives an array of ``(cx, cy, tx, ty, left, top, across, cells)``, NaN for missing pixels.
    """
    return _call("geo_cut_block", cells, grid, chunk, width, height)


def join_pieces(pieces, width, height) -> Column:
    """``(n_valid, cells)`` of the tile made of ``(left, top, across, cells)``; the largest depth counts."""
    return _call("geo_join_pieces", pieces, width, height)


def place_cells(places, values, size) -> Column:
    """``(n_valid, cells)`` of the tile of ``size`` cells with ``values`` at ``places``."""
    return _call("geo_place_cells", places, values, size)


def warp_block(cells, right, below, corner, grid, res, dst_srid) -> Column:
    """One raster block resampled onto the square lattice ``res`` of ``dst_srid``.

    Gives ``(ix0, iy0, across, cells)``: the lattice cells from ``(ix0, iy0)`` on, row by row
    with ``across`` in each, NaN where there is no value.
    """
    return _call("geo_warp_block", cells, right, below, corner, grid, res, dst_srid)


def is_polygonal(g) -> Column:
    return geom_type(g).isin(*POLYGONAL_TYPES)
