WITH sites AS MATERIALIZED (
    SELECT row_number() OVER () AS site, latitude, longitude, spelling(city) AS city_spelling,
        records
    FROM (
        SELECT city, latitude, longitude,
            list(DISTINCT {update_id: update_id, source_system: source_system, id: id})
            AS records
        FROM feed_updates LEFT JOIN name_cities USING (name)
        WHERE latitude + longitude IS NOT NULL
        GROUP BY ALL
    )
),
by_city AS (
    SELECT DISTINCT ON (site)
        site, code_insee, latitude_centre, longitude_centre,
        haversine(latitude, longitude, latitude_centre, longitude_centre) AS km
    FROM sites JOIN located_communes
        ON haversine(latitude, longitude, latitude_centre, longitude_centre) < 50
        OR similarity(city_spelling, commune_spelling) > 0.5
    ORDER BY similarity(city_spelling, commune_spelling) DESC, km, code_insee, nom_standard
),
by_position AS (
    SELECT DISTINCT ON (site) site, code_insee
    FROM sites JOIN located_communes
        ON haversine(latitude, longitude, latitude_centre, longitude_centre) < 100
    ORDER BY haversine(latitude, longitude, latitude_centre, longitude_centre), code_insee
)
SELECT
    record.update_id, record.source_system, record.id AS magasin_id,
    by_city.code_insee AS code_insee_from_name, by_position.code_insee AS code_insee_from_gps,
    km AS distance_gps_vs_commune,
    if(km > 50, 'CRITIQUE', if(km > 10, 'MAJEURE', if(km > 1, 'MINEURE', 'OK')))
        AS niveau_anomalie_gps,
    if(km > 10, latitude_centre, latitude) AS latitude_corrigee,
    if(km > 10, longitude_centre, longitude) AS longitude_corrigee,
    km > 10 AS coords_corrigees
FROM (SELECT site, latitude, longitude, unnest(records) AS record FROM sites)
JOIN by_city USING (site)
JOIN by_position USING (site)
