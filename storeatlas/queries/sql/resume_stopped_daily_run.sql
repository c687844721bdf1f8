SELECT 'validated' AS stage, 'reused' AS action, count(*) AS row_count FROM validate_store_gps
UNION ALL SELECT 'deduplicated', 'reused', count(*) FROM dedup_stores
UNION ALL SELECT 'enriched', 'built', count(*) FROM enrich_stores
UNION ALL SELECT 'dimension', 'built', count(*) FROM update_dimension_daily
