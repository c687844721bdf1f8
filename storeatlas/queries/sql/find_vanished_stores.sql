SELECT
    magasin_key, magasin_id, source_system, nom_magasin, valid_from,
    (source_system, magasin_id) IN (SELECT (source_system, id::VARCHAR) FROM feed_rows)
        AS still_in_feed
FROM publish_current_stores ANTI JOIN enrich_stores USING (magasin_id, source_system)
