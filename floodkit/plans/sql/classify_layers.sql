-- Layers with a literal _L_, _M_ or _H_ marker, tested in that order.
SELECT layer_id, layer_name,
       CASE WHEN contains(layer_name, '_L_') THEN 'L' WHEN contains(layer_name, '_M_') THEN 'M' ELSE 'H' END AS risk
FROM layer_catalog
WHERE contains(layer_name, '_L_') OR contains(layer_name, '_M_') OR contains(layer_name, '_H_')
