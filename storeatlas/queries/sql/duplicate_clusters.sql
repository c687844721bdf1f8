WITH RECURSIVE reached (th_id, other_th_id) AS (
    SELECT th_id, th_id FROM confirmed_duplicate_pairs
    UNION
    SELECT reached.th_id, onward.th_id
    FROM reached
    JOIN confirmed_duplicate_pairs via ON via.th_id = other_th_id
    JOIN confirmed_duplicate_pairs onward ON onward.gi_id = via.gi_id
),
members AS (
    SELECT 'TH' AS source_system, th_id AS magasin_id, min(other_th_id) AS cluster_id
    FROM reached GROUP BY th_id
    UNION ALL
    SELECT 'GI', gi_id, min(other_th_id)
    FROM reached JOIN confirmed_duplicate_pairs USING (th_id) GROUP BY gi_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members
