WITH outcomes (family, status) AS (
    SELECT 'feeds', status FROM check_feed_rules
    UNION ALL SELECT 'dedup', status FROM check_dedup_rules
    UNION ALL SELECT 'dimension', status FROM check_dimension_rules
    UNION ALL SELECT 'history', if(count(*) = 0, 'pass', 'error') FROM check_one_current_version
    UNION ALL SELECT 'history', if(count(*) = 0, 'pass', 'error') FROM check_overlapping_versions
    UNION ALL SELECT 'history', if(count(*) = 0, 'pass', 'error') FROM check_stores_in_dimension
)
SELECT
    coalesce(family, 'all') AS suite,
    count(*) AS checks,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'error') AS errors,
    rounded_percent(errors, checks) AS failure_pct,
    failure_pct > 10 AS alert,
    errors > 0 AS blocks_release
FROM outcomes
GROUP BY ROLLUP (family)
