-- Per complete H/M/L scenario group and pixel, the largest valid band-1 depth.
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
g AS (
  SELECT l.file_id AS l_id, m.file_id AS m_id, h.file_id AS h_id
  FROM raster_files l
  JOIN raster_files m ON m.collection = 'pgra_m'
   AND m.path = replace(replace(l.path, '/pgra_l/', '/pgra_m/'), '_altezza_l', '_altezza_m')
   AND (m.srid, m.x0, m.y0, m.res_x, m.res_y, m.width, m.height) = (l.srid, l.x0, l.y0, l.res_x, l.res_y, l.width, l.height)
  JOIN raster_files h ON h.collection = 'pgra_h'
   AND h.path = replace(replace(l.path, '/pgra_l/', '/pgra_h/'), '_altezza_l', '_altezza_h')
   AND (h.srid, h.x0, h.y0, h.res_x, h.res_y, h.width, h.height) = (l.srid, l.x0, l.y0, l.res_x, l.res_y, l.width, l.height)
  WHERE l.collection = 'pgra_l'),
mx AS (
  SELECT g.l_id AS file_id, p.px, p.py, max(p.depth) AS depth
  FROM p JOIN g ON p.file_id IN (g.l_id, g.m_id, g.h_id)
  WHERE p.band = 1 GROUP BY g.l_id, p.px, p.py)
SELECT file_id, px, py, depth FROM mx
