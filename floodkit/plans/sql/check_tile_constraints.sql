-- Per collection: distinct CRS, pixel size, band count and nodata (undeclared as -9999), and the extent.
WITH f AS (SELECT *, coalesce(nodata, -9999.0) AS nd FROM raster_files)
SELECT collection, count(*) AS n_files, count(DISTINCT srid) AS n_srid, count(DISTINCT (res_x, res_y)) AS n_res,
       count(DISTINCT bands) AS n_bands, count(DISTINCT nd) AS n_nodata,
       count(DISTINCT srid) = 1 AND count(DISTINCT (res_x, res_y)) = 1 AND count(DISTINCT bands) = 1
         AND count(DISTINCT nd) = 1 AS consistent,
       min(x0) AS xmin, min(y0 - height * res_y) AS ymin, max(x0 + width * res_x) AS xmax, max(y0) AS ymax
FROM f GROUP BY collection
