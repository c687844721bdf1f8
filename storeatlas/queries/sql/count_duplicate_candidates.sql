WITH pairs AS (
    SELECT
        th.id, th.commune = gi.commune AS shared,
        greatest(abs(th.lat - gi.lat), abs(th.lon - gi.lon)) < 0.01 AS near
    FROM comparable_stores th LEFT JOIN comparable_stores gi ON gi.source_system = 'GI'
    WHERE th.source_system = 'TH'
)
SELECT
    id AS th_id,
    count(*) FILTER (shared) AS same_commune,
    count(*) FILTER (near) AS in_box,
    count(*) FILTER (shared OR near) AS candidates
FROM pairs
GROUP BY id
