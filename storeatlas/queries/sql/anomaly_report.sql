WITH sources AS (
    SELECT
        source_system, count(*) AS size, count(*) FILTER (NOT coords_dans_plage_france) AS abroad,
        avg(size) OVER () AS mean, stddev_samp(size) OVER () AS deviation,
        rounded_percent(abroad, size) AS pct
    FROM publish_current_stores
    GROUP BY source_system
),
found (anomaly_type, source_system, metric_value, avg_record_count, stddev_record_count,
    coords_invalid_pct)
AS (
    SELECT 'volumetry', source_system, size, mean, deviation, NULL
    FROM sources WHERE abs(size - mean) > 2 * deviation
    UNION ALL
    SELECT 'quality', source_system, size, NULL, NULL, pct FROM sources WHERE pct > 10
)
SELECT *, true AS is_anomaly, run_time() AS detected_at FROM found
