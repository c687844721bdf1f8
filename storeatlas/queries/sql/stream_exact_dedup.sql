SELECT DISTINCT ON (name_key, lat_key, lon_key)
    upper(replace(trim(nom_magasin, ' '), 'ß', 'SS')) AS name_key,
    latitude::VARCHAR::DECIMAL(7, 4) AS lat_key,
    longitude::VARCHAR::DECIMAL(7, 4) AS lon_key,
    source_system, magasin_id, update_id,
    count(DISTINCT source_system) OVER (PARTITION BY name_key, lat_key, lon_key) > 1
        AS in_both_feeds
FROM complete_records
ORDER BY source_system DESC, magasin_id, update_id
