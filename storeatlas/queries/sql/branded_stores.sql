-- The current versions that have a position and a brand.
SELECT magasin_key, upper(replace(regexp_extract(nom_magasin, '[^ ]+'), 'ß', 'SS')) AS brand,
    latitude, longitude
FROM dim_magasin
WHERE is_current AND brand != '' AND latitude + longitude IS NOT NULL
