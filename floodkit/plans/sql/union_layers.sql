-- The three national mosaic layers stacked, repeated features kept.
SELECT z.fid, c.layer_name AS layer, c.srid, z.source_fid, z.return_period, z.return_period_num, z.geometry
FROM hazard_zones z JOIN layer_catalog c ON z.layer_id = c.layer_id
WHERE c.layer_name IN ('mosaico_HPH_2020', 'mosaico_MPH_2020', 'mosaico_LPH_2020')
