SELECT
    'dim_magasin' AS table_name, run_time() AS measured_at, max(valid_from) AS last_updated_at,
    date_diff('hour', timezone('UTC', last_updated_at), timezone('UTC', measured_at)) AS age_hours,
    CASE WHEN source_system IS NULL
        THEN timezone('UTC', measured_at)::DATE - timezone('UTC', last_updated_at)::DATE END
            AS age_days,
    CASE WHEN source_system IS NULL THEN coalesce(age_hours < 24, false) END AS sla_met,
    source_system
FROM publish_current_stores
GROUP BY ROLLUP (source_system)
