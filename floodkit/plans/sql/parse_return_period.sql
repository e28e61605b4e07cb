-- The number when present (NaN as NULL), else the smallest run of ASCII digits in the text.
SELECT fid, return_period, return_period_num,
       CASE WHEN return_period_num IS NOT NULL THEN (CASE WHEN isnan(return_period_num) THEN NULL ELSE return_period_num END)
            ELSE list_min(list_transform(regexp_extract_all(return_period, '[0-9]+'), lambda x: TRY_CAST(x AS DOUBLE))) END AS rp_parsed
FROM hazard_zones
