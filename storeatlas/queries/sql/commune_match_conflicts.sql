SELECT
    e.magasin_id, e.source_system, e.nom_magasin, matched_code_insee, distance_km,
    feed, feed_id, code_insee_from_name
FROM enrich_stores e
JOIN store_origins USING (magasin_id, source_system)
JOIN validate_store_gps v ON v.source_system = feed AND v.magasin_id = feed_id
WHERE matched_code_insee != code_insee_from_name
