SELECT
    a.source_system, a.id AS low_id, b.id AS high_id,
    similarity(a.spelt, b.spelt) AS name_similarity,
    haversine(a.lat, a.lon, b.lat, b.lon) AS distance_km
FROM comparable_stores a JOIN comparable_stores b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
WHERE a.source_system = b.source_system AND a.id < b.id
    AND distance_km <= 0.5 AND name_similarity >= 0.85
