-- Each local patch's extent as a window of the 5 m base grid: offsets round down, lengths to nearest.
SELECT file_id,
       CAST(floor((x0 - 4000000) / 5) AS BIGINT) AS col_off,
       CAST(floor((3000000 - y0) / 5) AS BIGINT) AS row_off,
       CAST(floor(((x0 + width * res_x) - x0) / 5 + 0.5) AS BIGINT) AS w,
       CAST(floor((y0 - (y0 - height * res_y)) / 5 + 0.5) AS BIGINT) AS h
FROM raster_files WHERE collection = 'local_patch'
