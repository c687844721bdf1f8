-- The stores that are in some confirmed pair.
SELECT 'TH' AS source_system, th_id::VARCHAR AS magasin_id FROM confirmed_duplicate_pairs
UNION
SELECT 'GI', gi_id::VARCHAR FROM confirmed_duplicate_pairs
