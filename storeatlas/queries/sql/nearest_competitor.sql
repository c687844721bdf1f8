WITH rivals AS (
    SELECT own.magasin_key, min({
        km: haversine(own.latitude, own.longitude, other.latitude, other.longitude),
        rival: other.magasin_key
    }) AS closest
    FROM branded_stores own JOIN branded_stores other ON other.brand != own.brand
    GROUP BY own.magasin_key
)
SELECT magasin_key, brand, closest.rival AS competitor_key, closest.km AS distance_km
FROM branded_stores LEFT JOIN rivals USING (magasin_key)
