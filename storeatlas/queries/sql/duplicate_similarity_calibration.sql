SELECT
    round(name_similarity * 1e6)::INT // 10000 AS similarity_pct,
    count(*) AS pairs,
    count(*) FILTER (name_similarity <= 0.9) AS borderline_pairs,
    100 * pairs / sum(pairs) OVER () AS pct_of_pairs,
    avg(distance_km) AS avg_distance_km
FROM confirmed_duplicate_pairs
GROUP BY similarity_pct
