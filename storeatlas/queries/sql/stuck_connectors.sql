WITH resent AS (
    SELECT
        source_system, id AS magasin_id,
        count(DISTINCT update_id) AS records,
        records - count(DISTINCT (name, latitude, longitude)) AS resends,
        min(changed_at) AS first_sent_at, max(changed_at) AS last_sent_at
    FROM feed_updates
    GROUP BY source_system, id
    HAVING resends > 0
)
SELECT *, round(exp(avg(ln(resends)) OVER (PARTITION BY source_system)), 3) AS usual_resends
FROM resent
QUALIFY resends > 30 * usual_resends
