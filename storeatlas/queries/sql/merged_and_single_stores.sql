-- The golden records, and every validated store as the row it gives if it stays unpaired.
SELECT
    id::VARCHAR AS magasin_id, name AS nom_magasin, lat AS latitude, lon AS longitude,
    source_system,
    [source_system] AS sources_merged, run_time() AS loaded_at, false AS is_merged_record,
    NULL::DOUBLE AS merge_name_similarity, NULL::DOUBLE AS merge_distance_km,
    if(source_system = 'TH', magasin_id, NULL) AS original_th_id,
    if(source_system = 'GI', magasin_id, NULL) AS original_gi_id
FROM comparable_stores
UNION ALL BY NAME
SELECT *, ['TH', 'GI'] AS sources_merged, true AS is_merged_record FROM golden_records
