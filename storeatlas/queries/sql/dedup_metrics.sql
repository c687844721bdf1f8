SELECT
    total_stores, golden_records, unique_stores,
    rounded_percent(golden_records, total_stores) AS pct_duplicates,
    stores_removed,
    rounded_percent(stores_removed, baseline) AS pct_reduction
FROM dedup_volumes
