WITH measured (metric_name, metric_value, threshold, wanted_sign) AS (
    SELECT 'completeness_nom_magasin', avg(if(nom_magasin IS NULL, 0, 100)), 95, 1
    FROM publish_current_stores
    UNION ALL
    SELECT 'coords_france_rate', avg(if(coords_dans_plage_france, 100, 0)), 90, 1
    FROM publish_current_stores
    UNION ALL
    SELECT 'match_fiable_rate', avg(if(match_fiable, 100, 0)), 80, 1 FROM publish_current_stores
    UNION ALL
    SELECT 'unique_current_rate', avg(if(versions = 1, 100, 0)), 100, 0
    FROM (SELECT count(*) AS versions
        FROM publish_current_stores GROUP BY magasin_id, source_system)
    UNION ALL
    SELECT 'age_hours', age_hours, 24, -1 FROM freshness_report WHERE source_system IS NULL
)
SELECT
    metric_name, metric_value, threshold::DOUBLE AS threshold,
    if(sign(metric_value - threshold) = wanted_sign, 'OK', 'KO') AS status
FROM measured
