WITH gone AS MATERIALIZED (
    SELECT *, spelling(nom_magasin) AS old_spelling
    FROM dim_magasin SEMI JOIN find_vanished_stores USING (magasin_key)
),
today AS MATERIALIZED (
    SELECT *, spelling(nom_magasin) AS new_spelling FROM enriched_records
),
best AS (
    SELECT DISTINCT ON (magasin_key)
        magasin_key,
        feed = g.source_system AND feed_id::VARCHAR = g.magasin_id AS same_record,
        t.magasin_id AS successor_id, t.source_system AS successor_source,
        similarity(old_spelling, new_spelling) AS likeness,
        haversine(g.latitude, g.longitude, t.latitude, t.longitude)
            + 0 * g.latitude * g.longitude AS km
    FROM gone g, today t
    WHERE same_record OR (km <= 0.5 AND likeness >= 0.85)
    ORDER BY same_record DESC, likeness DESC, round(km, 6), successor_source, successor_id
)
SELECT
    magasin_key, magasin_id, source_system,
    CASE same_record WHEN true THEN 'same_record' WHEN false THEN 'lookalike' ELSE 'none' END AS link,
    successor_id, successor_source, likeness AS name_similarity, km AS distance_km
FROM gone LEFT JOIN best USING (magasin_key)
