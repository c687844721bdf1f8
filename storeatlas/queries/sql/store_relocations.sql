WITH steps AS (
    SELECT *, lag(d) OVER (PARTITION BY magasin_id, source_system ORDER BY valid_from, magasin_key)
        AS older
    FROM dim_magasin d
    WHERE latitude + longitude IS NOT NULL
)
SELECT
    magasin_key, older.magasin_key AS previous_key, magasin_id, source_system,
    valid_from AS moved_at,
    haversine(older.latitude, older.longitude, latitude, longitude) AS distance_km,
    if(distance_km > 50, 'CRITIQUE', if(distance_km > 10, 'MAJEURE', 'MINEURE')) AS gravity
FROM steps
WHERE previous_key IS NOT NULL AND distance_km > 1
