SELECT magasin_id, source_system, count(*) AS current_count
FROM publish_current_stores
GROUP BY ALL
HAVING current_count > 1
