-- Cleaned return period of classified zones: sentinels and values <= 0 dropped, capped, then filled.
WITH z AS (
  SELECT z.fid,
         CASE WHEN contains(c.layer_name, '_L_') THEN 'L' WHEN contains(c.layer_name, '_M_') THEN 'M'
              WHEN contains(c.layer_name, '_H_') THEN 'H' END AS risk,
         list_contains(c.fields, 'returnPeriod') OR (c.file_format = 'shp' AND list_contains(c.fields, 'returnPeri')) AS declares,
         CASE WHEN z.return_period_num IS NOT NULL THEN (CASE WHEN isnan(z.return_period_num) THEN NULL ELSE z.return_period_num END)
              ELSE list_min(list_transform(regexp_extract_all(z.return_period, '[0-9]+'), lambda x: TRY_CAST(x AS DOUBLE))) END AS p
  FROM hazard_zones z JOIN layer_catalog c ON z.layer_id = c.layer_id
), v AS (
  SELECT fid, risk, declares,
         CASE WHEN p IN (-9999, -7777, 9999, 7777) OR p <= 0 THEN NULL ELSE p END AS p,
         CASE risk WHEN 'H' THEN 10.0 WHEN 'M' THEN 50.0 ELSE 200.0 END AS dflt,
         CASE risk WHEN 'H' THEN 50.0 WHEN 'M' THEN 200.0 ELSE 500.0 END AS cap
  FROM z WHERE risk IS NOT NULL
)
SELECT fid, risk,
       CAST(CASE WHEN NOT declares OR p IS NULL THEN dflt ELSE least(p, cap) END AS DOUBLE) AS rp
FROM v
