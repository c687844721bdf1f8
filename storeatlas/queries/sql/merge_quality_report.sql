SELECT
    golden_records AS total_duplicates,
    round(list_avg(similarity_thousandths)) / 1000 AS avg_name_similarity,
    round(list_min(similarity_thousandths)) / 1000 AS min_name_similarity,
    round(list_max(similarity_thousandths)) / 1000 AS max_name_similarity,
    round(list_avg(distances), 3) AS avg_distance_km,
    round(list_min(distances), 3) AS min_distance_km,
    round(list_max(distances), 3) AS max_distance_km,
    len([km FOR km IN distances IF km <= 0.1]) AS duplicates_0_100m,
    len([km FOR km IN distances IF km > 0.1 AND km <= 0.3]) AS duplicates_100_300m,
    len([km FOR km IN distances IF km > 0.3]) AS duplicates_300_500m,
    rounded_percent(duplicates_0_100m, golden_records) AS pct_very_close,
    rounded_percent(duplicates_100_300m, golden_records) AS pct_close,
    rounded_percent(duplicates_300_500m, golden_records) AS pct_far
FROM dedup_volumes
