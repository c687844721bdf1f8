WITH arisen (case_type, source_system, magasin_id, proposal, distance_km) AS (
    SELECT 'pair', 'TH', th_id, gi_id::VARCHAR, distance_km
    FROM confirmed_duplicate_pairs WHERE name_similarity <= 0.9
    UNION ALL
    SELECT 'position', source_system, magasin_id, code_insee_from_name, distance_gps_vs_commune
    FROM validate_store_gps WHERE niveau_anomalie_gps = 'MINEURE'
    UNION ALL
    SELECT 'commune', feed, feed_id, matched_code_insee, distance_km
    FROM enriched_records WHERE coords_correction_requise
),
verdicts (case_type, source_system, magasin_id, proposal, review_id, verdict) AS (
    SELECT 'pair', 'TH', th_id, gi_id::VARCHAR, review_id, same_store FROM pair_reviews
    UNION ALL
    SELECT unnest(['position', 'commune']), source_system, id, code_insee, review_id, is_correct
    FROM commune_reviews
)
SELECT
    case_type, source_system, magasin_id, proposal,
    max(distance_km) AS distance_km, count(DISTINCT review_id) AS undecided_reviews
FROM arisen LEFT JOIN verdicts USING (case_type, source_system, magasin_id, proposal)
GROUP BY case_type, source_system, magasin_id, proposal
HAVING count(verdict) = 0
