WITH suspects AS MATERIALIZED (
    SELECT *, spelling(city) AS city_spelling
    FROM one_row_per_store JOIN name_cities ON name = nom_magasin
    WHERE in_mainland(longitude, latitude)
),
matched AS (
    SELECT DISTINCT ON (source_system, magasin_id)
        source_system, magasin_id, nom_magasin,
        longitude AS likely_latitude, latitude AS likely_longitude,
        code_insee AS code_insee_from_name,
        haversine(longitude, latitude, latitude_centre, longitude_centre) AS distance_gps_vs_commune
    FROM suspects JOIN located_communes ON similarity(city_spelling, commune_spelling) > 0.5
    ORDER BY similarity(city_spelling, commune_spelling) DESC, distance_gps_vs_commune, code_insee
)
SELECT * FROM matched WHERE distance_gps_vs_commune <= 10
