WITH grouped AS (
    SELECT
        cluster_id,
        first(name ORDER BY length(name) DESC, s.source_system DESC, id) AS nom_magasin,
        first(s ORDER BY is_precise DESC, is_valid DESC, s.source_system DESC, id) AS best,
        list(id::VARCHAR) FILTER (s.source_system = 'TH') AS th_ids,
        list(id::VARCHAR) FILTER (s.source_system = 'GI') AS gi_ids
    FROM duplicate_clusters c
    JOIN comparable_stores s ON s.source_system = c.source_system AND id = magasin_id
    GROUP BY cluster_id
)
SELECT
    cluster_id, nom_magasin, best.lat AS latitude, best.lon AS longitude, best.source_system,
    array_to_string(list_sort(th_ids), ',') AS original_th_id,
    array_to_string(list_sort(gi_ids), ',') AS original_gi_id
FROM grouped
