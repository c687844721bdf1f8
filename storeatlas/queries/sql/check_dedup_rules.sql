WITH missing AS (
    SELECT count(*) - count(COLUMNS(
        ['magasin_id', 'nom_magasin', 'latitude', 'longitude', 'source_system', 'sources_merged']
    ))
    FROM dedup_stores
),
counts (rule, column_name, severity, failures) AS (
    SELECT 'not_null', name, 'error', value FROM (UNPIVOT missing ON COLUMNS(*))
    UNION ALL
    SELECT 'unique', 'magasin_id', 'error', count(*)
    FROM (SELECT magasin_id FROM dedup_stores GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values', 'source_system', 'error', count(*)
    FROM dedup_stores WHERE source_system NOT IN ('TH', 'GI')
    UNION ALL
    SELECT 'between', 'merge_name_similarity', 'error', count(*)
    FROM dedup_stores WHERE merge_name_similarity NOT BETWEEN 0.85 AND 1
    UNION ALL
    SELECT 'between', 'merge_distance_km', 'warn', count(*)
    FROM dedup_stores WHERE merge_distance_km NOT BETWEEN 0 AND 0.5
    UNION ALL
    SELECT 'row_count', '*', 'warn', (count(*) NOT BETWEEN 60000 AND 65000)::BIGINT
    FROM dedup_stores
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counts
