SELECT
    total_stores, golden_records, unique_stores, stores_removed,
    round(list_avg(similarity_thousandths)) / 1000 AS avg_name_sim,
    round(list_avg(distances), 3) AS avg_distance_km,
    round(list_max(distances), 3) AS max_distance_km,
    len([km FOR km IN distances IF km <= 0.1]) AS dup_0_100m,
    len([km FOR km IN distances IF km BETWEEN 0.1 AND 0.3]) AS dup_100_300m,
    len([km FOR km IN distances IF km > 0.3]) AS dup_300_500m
FROM dedup_volumes
