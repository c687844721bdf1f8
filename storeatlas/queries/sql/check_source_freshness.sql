SELECT
    source_system,
    max(source_loaded_at) AS last_loaded_at,
    (epoch_us(run_time()) - epoch_us(last_loaded_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 12 THEN 'pass' WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END
        AS status
FROM (VALUES ('TH'), ('GI')) feeds (source_system)
LEFT JOIN feed_rows USING (source_system)
GROUP BY source_system
