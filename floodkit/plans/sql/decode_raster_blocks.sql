-- Valid pixels of every stored block: not padding, not NaN, not the file's nodata (-9999 if undeclared).
WITH b AS (SELECT DISTINCT ON (file_id, band, bx, "by") * FROM depth_blocks),
e AS (SELECT file_id, band, bx, "by", unnest(cells) AS v, unnest(range(len(cells))) AS i FROM b)
SELECT e.file_id, e.band,
       e.bx * f.block_size + e.i % f.block_size AS px,
       e."by" * f.block_size + e.i // f.block_size AS py,
       e.v AS depth
FROM e JOIN raster_files f ON e.file_id = f.file_id
WHERE e.bx * f.block_size + e.i % f.block_size < f.width
  AND e."by" * f.block_size + e.i // f.block_size < f.height
  AND NOT isnan(e.v) AND CAST(e.v AS DOUBLE) <> coalesce(f.nodata, -9999.0)
