WITH counts AS (
    SELECT rule, column_name, severity, count(magasin_key) AS failures
    FROM dimension_row_rules LEFT JOIN failing_dimension_rows USING (rule, column_name, severity)
    GROUP BY ALL
    UNION ALL
    SELECT 'unique', 'magasin_key', 'error', count(*)
    FROM (SELECT magasin_key FROM dim_magasin GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'row_count', '*', 'warn', (count(*) NOT BETWEEN 60000 AND 65000)::BIGINT FROM dim_magasin
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counts
