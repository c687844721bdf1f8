WITH calendar AS (
    SELECT
        source_system,
        unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-11-10', INTERVAL 1 DAY))
            AS midnight
    FROM (SELECT DISTINCT source_system FROM dim_magasin)
),
snapshots AS (
    SELECT c.source_system, midnight, count(magasin_key) AS versions,
        count(*) FILTER (match_fiable) AS sure
    FROM calendar c LEFT JOIN dim_magasin d
        ON d.source_system = c.source_system
        AND timezone('UTC', valid_from) <= midnight
        AND coalesce(timezone('UTC', valid_to), 'infinity') > midnight
    GROUP BY ALL
)
SELECT
    source_system, midnight::DATE AS snapshot_date, versions,
    100 * sure / nullif(versions, 0) AS reliable_pct,
    coalesce(5 * abs(versions - lag(versions) OVER daily) > lag(versions) OVER daily, false)
        AS volume_alert,
    coalesce(10 * sure * lag(versions) OVER daily < 9 * lag(sure) OVER daily * versions, false)
        AS match_alert
FROM snapshots
WINDOW daily AS (PARTITION BY source_system ORDER BY midnight)
