-- The counts and merge measures of the deduplicated stores, in one row.
SELECT
    count(*) AS total_stores,
    count(*) FILTER (is_merged_record) AS golden_records,
    count(*) FILTER (NOT is_merged_record) AS unique_stores,
    (SELECT count(*) FROM feed_rows) AS baseline,
    (SELECT count(*) FROM feed_rows) - count(*) AS stores_removed,
    coalesce(list(round(merge_name_similarity * 1e9) / 1e6), []) AS similarity_thousandths,
    coalesce(list(merge_distance_km), []) AS distances
FROM dedup_stores
