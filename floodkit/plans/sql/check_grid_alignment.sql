-- Offsets from the 5 m EPSG:3035 base grid in pixels, an absolute whole-number test and the relative one.
WITH d AS (SELECT file_id, srid, res_x, res_y,
                  (x0 - 4000000) / res_x AS dx, (3000000 - y0) / res_y AS dy FROM raster_files)
SELECT file_id, srid, res_x, dx, dy,
       srid = 3035 AND res_x = 5 AND res_y = 5
         AND abs(dx - round_even(dx, 0)) <= 1e-6 AND abs(dy - round_even(dy, 0)) <= 1e-6 AS aligned,
       srid = 3035 AND res_x = 5 AND res_y = 5
         AND abs(dx - round_even(dx, 0)) <= 1e-8 + 1e-5 * abs(round_even(dx, 0))
         AND abs(dy - round_even(dy, 0)) <= 1e-8 + 1e-5 * abs(round_even(dy, 0)) AS ref_aligned
FROM d
