-- Layers written per class container: zones with a geometry of classified, non-national layers.
WITH c AS (SELECT *, CASE WHEN contains(layer_name, '_L_') THEN 'L' WHEN contains(layer_name, '_M_') THEN 'M'
                          WHEN contains(layer_name, '_H_') THEN 'H' END AS risk FROM layer_catalog)
SELECT c.risk, c.container, c.layer_name, count(*) AS n_rows
FROM hazard_zones z JOIN c ON z.layer_id = c.layer_id
WHERE z.geometry IS NOT NULL AND c.risk IS NOT NULL
  AND c.layer_name NOT IN ('mosaico_HPH_2020', 'mosaico_MPH_2020', 'mosaico_LPH_2020')
GROUP BY ALL
