WITH matched AS (
    SELECT *, distance_gps_vs_commune AS km
    FROM one_row_per_store
    JOIN match_commune_by_city USING (source_system, magasin_id)
    JOIN nearest_commune USING (source_system, magasin_id)
)
SELECT
    magasin_id, nom_magasin, latitude AS latitude_originale, longitude AS longitude_originale,
    source_system, loaded_at, coords_dans_plage_france, coords_arrondies, ville_extraite,
    code_insee_from_name, commune_nom_from_name, code_insee_from_gps, commune_nom_from_gps,
    dep_code_from_name, similarity_ville_commune, distance_gps_vs_commune,
    if(km > 50, 'CRITIQUE', if(km > 10, 'MAJEURE', if(km > 1, 'MINEURE', 'OK')))
        AS niveau_anomalie_gps,
    code_insee_from_name != code_insee_from_gps AS coords_incoherentes,
    if(km > 10, latitude_centre, latitude) AS latitude_corrigee,
    if(km > 10, longitude_centre, longitude) AS longitude_corrigee,
    km > 10 AS coords_corrigees
FROM matched
