-- Rasters directly inside /data/pgra27/pgra_l whose names end in .tif.
WITH f AS (SELECT *, substr(path, length('/data/pgra27/pgra_l/') + 1) AS name FROM raster_files
           WHERE starts_with(path, '/data/pgra27/pgra_l/'))
SELECT path, name, regexp_replace(name, '\.tif$', '') AS stem, length, file_id
FROM f WHERE NOT contains(name, '/') AND ends_with(name, '.tif')
