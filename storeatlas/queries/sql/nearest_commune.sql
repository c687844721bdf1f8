SELECT DISTINCT ON (source_system, magasin_id)
    source_system, magasin_id,
    code_insee AS code_insee_from_gps, nom_standard AS commune_nom_from_gps,
    haversine(latitude, longitude, latitude_centre, longitude_centre) AS distance_km
FROM one_row_per_store
JOIN located_communes ON latitude_centre BETWEEN latitude - 1 AND latitude + 1
WHERE distance_km < 100
ORDER BY distance_km, code_insee, nom_standard
