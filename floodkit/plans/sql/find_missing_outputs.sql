-- pgra_l sources whose <stem>_3035_5m.tif is not in the warped output folder (exact, case-sensitive).
WITH s AS (SELECT file_id, path,
                  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.tif$', '') || '_3035_5m.tif' AS expected_name
           FROM raster_files WHERE collection = 'pgra_l')
SELECT file_id, path, expected_name FROM s
WHERE '/data/pgra27_3035/pgra_l/' || expected_name NOT IN (SELECT path FROM warped_files)
