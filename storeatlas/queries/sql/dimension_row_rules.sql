-- The rules that a single version can break.
SELECT 'not_null' AS rule, unnest([
    'magasin_key', 'magasin_id', 'nom_magasin', 'latitude', 'longitude', 'source_system',
    'coords_dans_plage_france', 'match_fiable', 'coords_correction_requise', 'valid_from',
    'is_current'
]) AS column_name, 'error' AS severity
UNION ALL
SELECT 'accepted_values', unnest(['source_system', 'coords_dans_plage_france', 'is_current']),
    'error'
UNION ALL
SELECT 'between', unnest(['latitude', 'longitude']), 'warn'
