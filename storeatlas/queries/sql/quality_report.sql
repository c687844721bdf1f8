WITH counts AS (
    SELECT
        'dim_magasin' AS table_name, run_time() AS measured_at, count(*) AS total_records,
        count(DISTINCT magasin_id) AS distinct_magasins,
        count(DISTINCT source_system) AS distinct_sources,
        count(*) - count(COLUMNS('^(magasin_id|nom_magasin|latitude|longitude)$')) AS "null_\1",
        count(*) FILTER (NOT coords_dans_plage_france) AS coords_hors_plage,
        count(*) FILTER (NOT match_fiable) AS match_non_fiable,
        count(magasin_id) AS with_id, count(nom_magasin) AS named,
        count(*) FILTER (coords_dans_plage_france) AS inside,
        count(*) FILTER (match_fiable) AS sure,
        source_system
    FROM publish_current_stores
    GROUP BY ROLLUP (source_system)
)
SELECT
    * EXCLUDE (with_id, named, inside, sure, source_system),
    rounded_percent(with_id, total_records) AS completeness_magasin_id_pct,
    rounded_percent(named, total_records) AS completeness_nom_magasin_pct,
    rounded_percent(inside, total_records) AS coords_valid_pct,
    rounded_percent(sure, total_records) AS match_fiable_pct
FROM counts WHERE source_system IS NULL
UNION ALL BY NAME
SELECT
    table_name, measured_at, total_records, source_system,
    rounded_percent(inside, total_records) AS coords_valid_pct
FROM counts WHERE source_system IS NOT NULL
