-- Chunked tile table: 128-pixel tiles cut inside 2000-pixel chunks, with the valid cells of band 1.
WITH b AS (SELECT DISTINCT ON (file_id, band, bx, "by") * FROM depth_blocks),
e AS (SELECT file_id, band, bx, "by", unnest(cells) AS v, unnest(range(len(cells))) AS i FROM b),
p AS (SELECT e.file_id, e.band,
             e.bx * f.block_size + e.i % f.block_size AS px,
             e."by" * f.block_size + e.i // f.block_size AS py,
             e.v AS depth
      FROM e JOIN raster_files f ON e.file_id = f.file_id
      WHERE e.bx * f.block_size + e.i % f.block_size < f.width
        AND e."by" * f.block_size + e.i // f.block_size < f.height
        AND NOT isnan(e.v) AND CAST(e.v AS DOUBLE) <> coalesce(f.nodata, -9999.0))
SELECT p.file_id, (p.px // 2000) * CAST(ceil(f.height / 2000.0) AS BIGINT) + p.py // 2000 AS chunk_id,
       (p.px % 2000) // 128 AS tx, (p.py % 2000) // 128 AS ty, CAST(count(*) FILTER (WHERE p.band = 1) AS INTEGER) AS n_valid
FROM p JOIN raster_files f ON p.file_id = f.file_id
GROUP BY ALL
