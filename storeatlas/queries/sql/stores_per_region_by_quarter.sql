SELECT starts::DATE AS quarter_start, reg_nom, count(DISTINCT (magasin_id, source_system)) AS stores
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-10-01',
    INTERVAL 3 MONTH) quarters (starts)
JOIN dim_magasin
    ON timezone('UTC', valid_from) < starts + INTERVAL 3 MONTH
    AND coalesce(timezone('UTC', valid_to), 'infinity') > starts
GROUP BY ALL
