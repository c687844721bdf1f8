WITH stores AS MATERIALIZED (
    SELECT *, spelling(nom_magasin) AS store_spelling FROM one_row_per_store
),
places AS MATERIALIZED (SELECT *, spelling(nom_standard) AS commune_spelling FROM clean_communes)
SELECT DISTINCT ON (source_system, magasin_id)
    source_system, magasin_id, code_insee AS matched_code_insee,
    similarity(store_spelling, commune_spelling) AS similarity_score,
    haversine(latitude, longitude, latitude_centre, longitude_centre) AS distance_km,
    similarity_score >= 0.7 AND distance_km <= 50 AS match_fiable
FROM stores JOIN places
    ON latitude >= latitude_centre - 0.5 AND latitude <= latitude_centre + 0.5
    AND longitude >= longitude_centre - 0.5 AND longitude <= longitude_centre + 0.5
WHERE similarity_score > 0.3
ORDER BY similarity_score DESC, distance_km, code_insee
