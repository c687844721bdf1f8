-- Each delivered record that has a name and a position, once.
SELECT DISTINCT * RENAME (id AS magasin_id, name AS nom_magasin)
FROM feed_updates
WHERE name IS NOT NULL AND latitude + longitude IS NOT NULL
