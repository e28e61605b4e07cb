-- National mosaic zones tagged with their class, the class return period and the layer name.
SELECT z.fid,
       CASE c.layer_name WHEN 'mosaico_HPH_2020' THEN 'H' WHEN 'mosaico_MPH_2020' THEN 'M' ELSE 'L' END AS risk,
       CAST(CASE c.layer_name WHEN 'mosaico_HPH_2020' THEN 20 WHEN 'mosaico_MPH_2020' THEN 100 ELSE 200 END AS INTEGER) AS rp,
       c.layer_name AS layer
FROM hazard_zones z JOIN layer_catalog c ON z.layer_id = c.layer_id
WHERE c.layer_name IN ('mosaico_HPH_2020', 'mosaico_MPH_2020', 'mosaico_LPH_2020')
