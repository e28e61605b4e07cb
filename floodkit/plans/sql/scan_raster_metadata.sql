-- Grid, extent, order within the collection and stored block count of every raster.
WITH b AS (SELECT file_id, count(*) AS n FROM (SELECT DISTINCT file_id, band, bx, "by" FROM depth_blocks) GROUP BY file_id)
SELECT f.file_id AS raster_id, collection, srid, x0, y0, res_x, res_y, width, height, bands,
       coalesce(nodata, -9999.0) AS nodata,
       x0 AS xmin, y0 - height * res_y AS ymin, x0 + width * res_x AS xmax, y0 AS ymax,
       CAST(rank() OVER (PARTITION BY collection ORDER BY path) AS INTEGER) AS source_order,
       coalesce(b.n, 0) AS n_blocks
FROM raster_files f LEFT JOIN b ON b.file_id = f.file_id
