SELECT
    magasin_key, code_postal,
    min(haversine(latitude, longitude, latitude_centre, longitude_centre))
        FILTER (latitude_centre + longitude_centre IS NOT NULL) AS distance_km,
    CASE WHEN distance_km > 10 THEN 'far' WHEN distance_km <= 10 THEN 'ok' ELSE 'unknown_code' END
        AS status
FROM dim_magasin LEFT JOIN communes USING (code_postal)
WHERE is_current AND code_postal IS NOT NULL AND latitude + longitude IS NOT NULL
GROUP BY magasin_key, code_postal
