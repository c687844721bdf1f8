WITH records AS (
    SELECT DISTINCT *, (epoch_us(source_loaded_at) - epoch_us(changed_at)) / 3600e6 AS delay
    FROM feed_updates
)
SELECT
    source_system,
    CASE
        WHEN delay < 0 THEN 'dated_ahead'
        WHEN delay <= 1 THEN 'on_time'
        WHEN delay <= 24 THEN 'over_an_hour'
        WHEN delay <= 168 THEN 'over_a_day'
        ELSE 'over_a_week'
    END AS lateness,
    count(*) AS records, avg(delay) AS avg_hours, max(delay) AS max_hours
FROM records
GROUP BY ALL
