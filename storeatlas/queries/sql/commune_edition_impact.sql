WITH editions AS (
    SELECT 'old' AS edition, * FROM clean_communes UNION ALL SELECT 'new', * FROM clean_edition
),
closest AS (
    SELECT DISTINCT ON (magasin_key, edition)
        magasin_key, edition, code_insee,
        haversine(latitude, longitude, latitude_centre, longitude_centre) AS km
    FROM dim_magasin JOIN editions ON abs(latitude - latitude_centre) < 1
    WHERE is_current AND longitude IS NOT NULL AND km < 100
    ORDER BY km, code_insee
)
SELECT
    magasin_key,
    max(code_insee) FILTER (edition = 'old') AS old_code_insee,
    max(code_insee) FILTER (edition = 'new') AS new_code_insee,
    max(km) FILTER (edition = 'old') AS old_km,
    max(km) FILTER (edition = 'new') AS new_km
FROM closest
GROUP BY magasin_key
HAVING old_code_insee IS DISTINCT FROM new_code_insee
