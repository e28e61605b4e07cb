-- 2000-pixel loading windows per raster, x as the outer loop, smaller at the right and bottom edges.
WITH f AS (SELECT file_id, width, height, CAST(ceil(height / 2000.0) AS BIGINT) AS ny,
                  CAST(ceil(width / 2000.0) AS BIGINT) AS nx FROM raster_files),
x AS (SELECT file_id, width, height, ny, unnest(range(nx)) AS ix FROM f),
y AS (SELECT *, unnest(range(ny)) AS iy FROM x)
SELECT file_id, ix * ny + iy AS chunk_id, ix * 2000 AS col_off, iy * 2000 AS row_off,
       least(2000, width - ix * 2000) AS w, least(2000, height - iy * 2000) AS h
FROM y
