WITH name_pairs AS MATERIALIZED (
    SELECT *
    FROM (SELECT DISTINCT nom_magasin, spelling(nom_magasin) AS store_spelling FROM dedup_stores)
    JOIN (SELECT code_insee, spelling(nom_standard) AS commune_spelling FROM clean_communes)
        ON nom_magasin IS NOT NULL
),
scores AS MATERIALIZED (
    SELECT nom_magasin, code_insee, similarity(store_spelling, commune_spelling) AS similarity_score
    FROM name_pairs
    WHERE similarity_score > 0.3
)
SELECT DISTINCT ON (source_system, magasin_id)
    dedup_stores.*,
    in_mainland(latitude, longitude) AS coords_dans_plage_france,
    0 IN (latitude * 1000 % 10, longitude * 1000 % 10) AS coords_arrondies,
    code_insee AS matched_code_insee,
    similarity_score,
    haversine(latitude, longitude, latitude_centre, longitude_centre) AS distance_km,
    nom_standard AS commune_nom, code_postal, dep_code, dep_nom, reg_code, reg_nom,
    latitude_centre AS commune_latitude, longitude_centre AS commune_longitude,
    similarity_score >= 0.7 AND distance_km <= 50 AS match_fiable,
    distance_km > 50 AS coords_correction_requise
FROM dedup_stores JOIN scores USING (nom_magasin) JOIN clean_communes USING (code_insee)
ORDER BY similarity_score DESC, distance_km, code_insee
