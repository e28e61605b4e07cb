-- Wanted attribute fields each layer declares (full name, or the 10-character name for shp) and lacks.
WITH w AS (
  SELECT ['fid', 'competentAuthority', 'nomeElIdr', 'sourceOfFlooding', 'characteristicOfFlooding',
          'mechanismOfFlooding', 'returnPeriod', 'determinationMethod', 'legenda'] AS wanted
), t AS (
  SELECT c.layer_id,
         list_filter(w.wanted, lambda x: list_contains(c.fields, x) OR (c.file_format = 'shp' AND list_contains(c.fields, left(x, 10)))) AS present,
         list_filter(w.wanted, lambda x: NOT (list_contains(c.fields, x) OR (c.file_format = 'shp' AND list_contains(c.fields, left(x, 10))))) AS missing
  FROM layer_catalog c, w
)
SELECT layer_id, present, missing, len(missing) = 0 AS strict_ok FROM t
