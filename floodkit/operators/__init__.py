"""DataFrame operators: spatial joins, overlays, dissolves, ranking and raster operators."""
