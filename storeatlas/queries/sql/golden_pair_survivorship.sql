WITH pairs AS (
    SELECT p.*, th, gi, if(th.is_precise OR (th.is_valid AND NOT gi.is_precise), th, gi) AS placed
    FROM confirmed_duplicate_pairs p
    JOIN comparable_stores th ON th.source_system = 'TH' AND th.id = th_id
    JOIN comparable_stores gi ON gi.source_system = 'GI' AND gi.id = gi_id
)
SELECT
    th_id, gi_id,
    if(length(gi.name) > length(th.name), gi.name, th.name) AS golden_nom,
    placed.lat AS golden_latitude, placed.lon AS golden_longitude,
    if(gi.is_precise AND NOT th.is_precise, 'GI', 'TH') AS golden_source,
    run_time() AS golden_loaded_at,
    name_similarity AS merge_name_similarity, distance_km AS merge_distance_km
FROM pairs
