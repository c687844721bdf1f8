WITH stores AS MATERIALIZED (
    SELECT *, spelling(city) AS city_spelling
    FROM one_row_per_store LEFT JOIN name_cities ON name = nom_magasin
),
namesakes AS MATERIALIZED (
    SELECT *
    FROM (SELECT DISTINCT city_spelling FROM stores)
    JOIN located_communes ON similarity(city_spelling, commune_spelling) > 0.5
),
candidates AS (
    SELECT * FROM stores JOIN namesakes USING (city_spelling)
    UNION ALL
    SELECT *
    FROM stores JOIN located_communes ON latitude_centre BETWEEN latitude - 1 AND latitude + 1
    WHERE haversine(latitude, longitude, latitude_centre, longitude_centre) < 50
)
SELECT DISTINCT ON (source_system, magasin_id)
    source_system, magasin_id, city AS ville_extraite, code_insee AS code_insee_from_name,
    nom_standard AS commune_nom_from_name, dep_code AS dep_code_from_name,
    latitude_centre, longitude_centre,
    similarity(city_spelling, commune_spelling) AS similarity_ville_commune,
    haversine(latitude, longitude, latitude_centre, longitude_centre) AS distance_gps_vs_commune
FROM candidates
ORDER BY similarity_ville_commune DESC, distance_gps_vs_commune, code_insee, nom_standard
