WITH ranked AS (
    SELECT *, row_number() OVER newest_first AS version_rank, lead(d) OVER newest_first AS older
    FROM dim_magasin d
    WINDOW newest_first AS (
        PARTITION BY magasin_id, source_system ORDER BY valid_from DESC, magasin_key DESC
    )
)
SELECT
    magasin_key, magasin_id, source_system, valid_from, valid_to, version_rank,
    older.magasin_key AS previous_key,
    CASE WHEN previous_key IS NOT NULL THEN concat_ws(
        ',',
        CASE WHEN nom_magasin IS DISTINCT FROM older.nom_magasin THEN 'nom_magasin' END,
        CASE WHEN latitude IS DISTINCT FROM older.latitude THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM older.longitude THEN 'longitude' END,
        CASE WHEN coords_dans_plage_france IS DISTINCT FROM older.coords_dans_plage_france
            THEN 'coords_dans_plage_france' END
    ) END AS changed_columns
FROM ranked
