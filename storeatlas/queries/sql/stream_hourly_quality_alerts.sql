WITH hours AS (
    SELECT
        source_system,
        timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start,
        count(*) AS records, count(name) AS named, count(latitude + longitude) AS located,
        count(latitude + longitude) FILTER (NOT in_mainland(latitude, longitude)) AS outside_coords
    FROM (SELECT DISTINCT * FROM feed_updates)
    GROUP BY ALL
)
SELECT
    source_system, hour_start, records, records - named AS null_names,
    records - located AS missing_coords,
    outside_coords, rounded_percent(outside_coords, located) AS coords_invalid_pct,
    coalesce(coords_invalid_pct > 10, false) AS is_anomaly
FROM hours
