WITH cells AS (
    FROM (SELECT d AS version, COLUMNS(*)::VARCHAR FROM dim_magasin d)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (version))))
)
SELECT version.magasin_key, version.magasin_id, version.source_system, rule, column_name, severity
FROM cells JOIN dimension_row_rules USING (column_name)
WHERE CASE
    WHEN rule = 'not_null' THEN cell IS NULL
    WHEN column_name = 'source_system' THEN cell NOT IN ('TH', 'GI')
    WHEN rule = 'accepted_values' THEN cell NOT IN ('true', 'false')
    WHEN version.coords_dans_plage_france IS NOT true THEN false
    WHEN column_name = 'latitude' THEN version.latitude NOT BETWEEN 41 AND 51.5
    ELSE version.longitude NOT BETWEEN -5.5 AND 10
END
