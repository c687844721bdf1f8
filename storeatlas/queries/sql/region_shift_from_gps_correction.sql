WITH moves AS (
    SELECT a.reg_code AS old_region, if(coords_corrigees, b.reg_code, a.reg_code) AS new_region
    FROM validate_store_gps
    JOIN clean_communes a ON a.code_insee = code_insee_from_gps
    JOIN clean_communes b ON b.code_insee = code_insee_from_name
)
SELECT
    reg_code,
    count(*) FILTER (old_region = reg_code) AS stores_before,
    count(*) FILTER (new_region = reg_code) AS stores_after,
    count(*) FILTER (new_region = reg_code AND old_region != reg_code) AS moved_in,
    count(*) FILTER (old_region = reg_code AND new_region != reg_code) AS moved_out
FROM (SELECT DISTINCT reg_code FROM clean_communes)
JOIN moves ON reg_code IN (old_region, new_region)
GROUP BY reg_code
