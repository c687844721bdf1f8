-- Every current version as it would be closed, and every one of today's stores as a new version.
SELECT * REPLACE (run_time() AS valid_to, false AS is_current) FROM publish_current_stores
UNION ALL
SELECT * FROM build_dimension_full_refresh
