-- Every raw row of both feeds. Going through text gives the double nearest to a decimal.
SELECT 'TH' AS source_system, id, name, latitude, longitude, source_loaded_at
FROM th_magasins
UNION ALL
SELECT 'GI', id, name, latitude::VARCHAR::DOUBLE, longitude::VARCHAR::DOUBLE, source_loaded_at
FROM gi_magasins
