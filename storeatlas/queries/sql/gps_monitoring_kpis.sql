WITH counts (kpi, threshold, stores) AS (
    SELECT 'corrected', 40, count(*) FROM validate_store_gps WHERE coords_corrigees
    UNION ALL
    SELECT 'critical', 25, count(*) FROM validate_store_gps WHERE niveau_anomalie_gps = 'CRITIQUE'
    UNION ALL
    SELECT 'no_city', 10, count(*) FROM validate_store_gps WHERE ville_extraite IS NULL
)
SELECT
    kpi, stores, 100 * stores / total AS pct, threshold, coalesce(pct > threshold, false) AS alert
FROM (SELECT *, (SELECT nullif(count(*), 0) FROM validate_store_gps) AS total FROM counts)
