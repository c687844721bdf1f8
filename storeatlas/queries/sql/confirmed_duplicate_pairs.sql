SELECT
    th.id AS th_id, gi.id AS gi_id,
    similarity(th.spelt, gi.spelt) AS name_similarity,
    haversine(th.lat, th.lon, gi.lat, gi.lon) AS distance_km
FROM comparable_stores th
JOIN comparable_stores gi ON gi.lat BETWEEN th.lat - 0.005 AND th.lat + 0.005
WHERE (th.source_system, gi.source_system) = ('TH', 'GI')
    AND distance_km <= 0.5 AND name_similarity >= 0.85
