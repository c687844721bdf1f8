WITH arrived AS (
    SELECT (feed, feed_id)
    FROM store_origins SEMI JOIN enrich_stores USING (source_system, magasin_id)
),
stores AS (SELECT DISTINCT source_system, id, (source_system, id) AS store FROM feed_rows)
SELECT source_system, id AS magasin_id, CASE
    WHEN store NOT IN (SELECT (source_system, magasin_id) FROM one_row_per_store)
        THEN 'no_coordinates'
    WHEN store NOT IN (SELECT (source_system, magasin_id) FROM match_commune_by_city)
        THEN 'no_commune_candidate'
    WHEN store NOT IN (SELECT (source_system, magasin_id) FROM nearest_commune)
        THEN 'no_commune_nearby'
    WHEN store NOT IN (SELECT (feed, feed_id) FROM store_origins) THEN 'id_clash'
    ELSE 'no_name_match'
END AS reason
FROM stores
WHERE store NOT IN (FROM arrived)
