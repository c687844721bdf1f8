WITH stores AS (
    SELECT
        bool_or(is_current) AS is_open,
        last(d ORDER BY valid_from, magasin_key) FILTER (latitude + longitude IS NOT NULL) AS latest
    FROM dim_magasin d
    GROUP BY magasin_id, source_system
)
SELECT
    code_insee, nom_standard,
    count(*) FILTER (is_open) AS open_stores,
    count(*) FILTER (NOT is_open) AS closed_stores,
    open_stores = 0 AS is_unserved
FROM clean_communes LEFT JOIN stores
    ON haversine(latest.latitude, latest.longitude, latitude_centre, longitude_centre) < 5
GROUP BY code_insee, nom_standard
