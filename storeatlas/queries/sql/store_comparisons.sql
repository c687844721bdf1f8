-- Each of today's stores against its current versions, with nulls ignored and with nulls counted.
SELECT
    magasin_id, source_system,
    last(held.magasin_key ORDER BY held.valid_from, held.magasin_key) AS existing_key,
    bool_or(false IN (
        held.nom_magasin = today.nom_magasin,
        held.latitude = today.latitude,
        held.longitude = today.longitude,
        held.coords_dans_plage_france = today.coords_dans_plage_france
    )) AS differs,
    bool_or(
        (held.nom_magasin, held.latitude, held.longitude, held.coords_dans_plage_france)
            IS DISTINCT FROM
        (today.nom_magasin, today.latitude, today.longitude, today.coords_dans_plage_france)
    ) AS differs_strictly
FROM enrich_stores today LEFT JOIN publish_current_stores held USING (magasin_id, source_system)
GROUP BY ALL
