SELECT
    md5(concat_ws(
        '-', golden_nom, round(golden_latitude * 1e6)::BIGINT, round(golden_longitude * 1e6)::BIGINT
    )) AS magasin_id,
    golden_nom AS nom_magasin,
    max(golden_latitude) AS latitude, max(golden_longitude) AS longitude,
    min(golden_source) AS source_system, run_time() AS loaded_at,
    sum(round(merge_name_similarity * 1e6)) / (count(*) * 1e6) AS merge_name_similarity,
    avg(merge_distance_km) AS merge_distance_km,
    array_to_string(list_sort(list(DISTINCT th_id::VARCHAR)), ',') AS original_th_id,
    array_to_string(list_sort(list(DISTINCT gi_id::VARCHAR)), ',') AS original_gi_id
FROM golden_pair_survivorship
GROUP BY magasin_id, nom_magasin
