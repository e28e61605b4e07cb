-- Every catalog layer with its class, feature and null-geometry counts and load times.
SELECT c.layer_id, c.container, c.layer_name, c.srid,
       CASE c.layer_name WHEN 'mosaico_HPH_2020' THEN 'H' WHEN 'mosaico_MPH_2020' THEN 'M' WHEN 'mosaico_LPH_2020' THEN 'L'
            ELSE CASE WHEN contains(c.layer_name, '_L_') THEN 'L' WHEN contains(c.layer_name, '_M_') THEN 'M'
                      WHEN contains(c.layer_name, '_H_') THEN 'H' END END AS risk,
       c.fields,
       count(z.fid) AS n_features,
       count(z.fid) FILTER (WHERE z.geometry IS NULL) AS n_null_geometry,
       min(z.loaded_at) AS first_loaded, max(z.loaded_at) AS last_loaded
FROM layer_catalog c LEFT JOIN hazard_zones z ON z.layer_id = c.layer_id
GROUP BY ALL
