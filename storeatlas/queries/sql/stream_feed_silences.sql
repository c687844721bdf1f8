SELECT
    source_system, source_loaded_at AS silent_from,
    lead(source_loaded_at) OVER (PARTITION BY source_system ORDER BY source_loaded_at)
        AS silent_until,
    (epoch_us(coalesce(silent_until, run_time())) - epoch_us(silent_from)) / 3600e6 AS silent_hours,
    if(silent_hours > 24, 'error', 'warn') AS status
FROM (SELECT DISTINCT source_system, source_loaded_at FROM feed_updates)
QUALIFY silent_hours > 12
