WITH versions AS (
    SELECT source_system, magasin_id,
        date_trunc('month', timezone('UTC', valid_from))::DATE AS began
    FROM dim_magasin
),
stores AS (SELECT source_system, magasin_id, list(began) AS months FROM versions GROUP BY ALL),
calendar AS (
    SELECT source_system, began AS month_start, count(*) AS versions_added
    FROM versions GROUP BY ALL
)
SELECT
    source_system, month_start, versions_added,
    count(*) FILTER (list_min(months) = month_start) AS new_stores,
    count(*) FILTER (list_min(months) < month_start) AS known_stores,
    count(*) FILTER (list_min(months) < month_start AND month_start IN months) AS changed_stores,
    100 * changed_stores / nullif(known_stores, 0) AS change_pct,
    coalesce(change_pct >= 5, false) AS over_target
FROM calendar JOIN stores USING (source_system)
GROUP BY source_system, month_start, versions_added
