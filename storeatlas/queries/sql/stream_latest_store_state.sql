SELECT DISTINCT ON (source_system, id)
    source_system, id AS magasin_id, name AS nom_magasin, latitude, longitude, changed_at, update_id
FROM feed_updates
WHERE latitude + longitude IS NOT NULL
ORDER BY changed_at DESC, update_id DESC
