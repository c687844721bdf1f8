SELECT
    id AS magasin_id, name AS nom_magasin, latitude, longitude, source_system,
    run_time() AS loaded_at,
    in_mainland(latitude, longitude) AS coords_dans_plage_france,
    0 IN (latitude % 1, longitude % 1) AS coords_arrondies
FROM feed_rows
WHERE latitude + longitude IS NOT NULL
