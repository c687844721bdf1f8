-- The validated stores under short names, at their corrected and their declared position.
SELECT
    source_system, magasin_id AS id, nom_magasin AS name, spelling(nom_magasin) AS spelt,
    latitude_corrigee AS lat, longitude_corrigee AS lon,
    latitude_originale AS declared_lat, longitude_originale AS declared_lon,
    code_insee_from_name AS commune,
    coords_dans_plage_france AS is_valid,
    coords_dans_plage_france AND NOT coords_arrondies AS is_precise
FROM validate_store_gps
