SELECT
    row_number() OVER (ORDER BY distance_gps_vs_commune DESC, source_system, magasin_id)::INT
        AS place,
    source_system, magasin_id, nom_magasin, niveau_anomalie_gps, distance_gps_vs_commune
FROM validate_store_gps
WHERE distance_gps_vs_commune > 50
QUALIFY place <= 5
