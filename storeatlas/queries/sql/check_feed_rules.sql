WITH ids AS (
    SELECT source_system, id, count(*) AS copies, count(*) - count(name) AS unnamed
    FROM feed_rows GROUP BY ALL
),
counts AS (
    SELECT source_system, unnest([
        {rule: 'not_null', column_name: 'id', found: sum(copies) FILTER (id IS NULL)},
        {rule: 'not_null', column_name: 'name', found: sum(unnamed)},
        {rule: 'unique', column_name: 'id', found: count(id) FILTER (copies > 1)}
    ], recursive := true)
    FROM (VALUES ('TH'), ('GI')) feeds (source_system) LEFT JOIN ids USING (source_system)
    GROUP BY source_system
)
SELECT
    source_system, rule, column_name, 'error' AS severity, coalesce(found, 0)::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM counts
