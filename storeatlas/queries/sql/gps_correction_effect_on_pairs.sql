WITH near AS MATERIALIZED (
    SELECT th, gi
    FROM comparable_stores th JOIN comparable_stores gi
        ON least(abs(th.lat - gi.lat), abs(th.declared_lat - gi.declared_lat)) < 0.005
    WHERE th.source_system = 'TH' AND gi.source_system = 'GI'
)
SELECT
    th.id AS th_id, gi.id AS gi_id,
    haversine(th.declared_lat, th.declared_lon, gi.declared_lat, gi.declared_lon) AS declared_km,
    haversine(th.lat, th.lon, gi.lat, gi.lon) AS corrected_km,
    CASE WHEN declared_km > 0.5 THEN 'gained' WHEN corrected_km > 0.5 THEN 'lost' ELSE 'kept' END
        AS effect
FROM near
WHERE least(declared_km, corrected_km) <= 0.5 AND similarity(th.spelt, gi.spelt) >= 0.85
