SELECT
    o.magasin_id, o.source_system, o.nom_magasin, is_merged_record, feed, feed_id,
    f.nom_magasin AS feed_name, f.latitude AS feed_latitude, f.longitude AS feed_longitude
FROM store_origins o JOIN one_row_per_store f ON f.source_system = feed AND f.magasin_id = feed_id
