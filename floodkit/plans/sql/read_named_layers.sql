-- Zone rows of every catalog layer with container and layer name.
SELECT z.fid, c.container, c.layer_name, z.source_fid, z.competent_authority, z.element_name,
       z.return_period, z.return_period_num, z.legenda, z.geometry, z.loaded_at
FROM hazard_zones z JOIN layer_catalog c ON z.layer_id = c.layer_id
