-- Loaded tile table: tiles of 128 pixels with a valid cell in any band, with the valid cells of band 1 and footprints.
WITH b AS (SELECT DISTINCT ON (file_id, band, bx, "by") * FROM depth_blocks),
e AS (SELECT file_id, band, bx, "by", unnest(cells) AS v, unnest(range(len(cells))) AS i FROM b),
p AS (SELECT e.file_id, e.band,
             e.bx * f.block_size + e.i % f.block_size AS px,
             e."by" * f.block_size + e.i // f.block_size AS py,
             e.v AS depth
      FROM e JOIN raster_files f ON e.file_id = f.file_id
      WHERE e.bx * f.block_size + e.i % f.block_size < f.width
        AND e."by" * f.block_size + e.i // f.block_size < f.height
        AND NOT isnan(e.v) AND CAST(e.v AS DOUBLE) <> coalesce(f.nodata, -9999.0)),
t AS (SELECT file_id, px // 128 AS tx, py // 128 AS ty, CAST(count(*) FILTER (WHERE band = 1) AS INTEGER) AS n_valid FROM p GROUP BY ALL)
SELECT t.file_id, t.tx, t.ty, f.srid, t.n_valid,
       f.x0 + t.tx * 128 * f.res_x AS xmin,
       f.y0 - least((t.ty + 1) * 128, f.height) * f.res_y AS ymin,
       f.x0 + least((t.tx + 1) * 128, f.width) * f.res_x AS xmax,
       f.y0 - t.ty * 128 * f.res_y AS ymax
FROM t JOIN raster_files f ON t.file_id = f.file_id
