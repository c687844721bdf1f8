SELECT niveau_anomalie_gps, count(*) AS stores,
    round(1000 * stores / sum(stores) OVER ()) / 10 AS pct
FROM validate_store_gps
GROUP BY niveau_anomalie_gps
