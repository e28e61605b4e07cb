-- Rows per layer written: zones with a geometry.
SELECT z.layer_id, c.layer_name, c.srid, count(*) AS n_rows
FROM hazard_zones z JOIN layer_catalog c ON z.layer_id = c.layer_id
WHERE z.geometry IS NOT NULL GROUP BY ALL
