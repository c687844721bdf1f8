WITH counted AS (
    SELECT DISTINCT ON (source_system, magasin_id, changed_at)
        source_system, magasin_id, nom_magasin, latitude, longitude, changed_at AS valid_from
    FROM complete_records
    ORDER BY update_id DESC
),
opened AS (
    SELECT * FROM counted
    QUALIFY (nom_magasin, latitude, longitude)
        IS DISTINCT FROM lag((nom_magasin, latitude, longitude))
        OVER (PARTITION BY source_system, magasin_id ORDER BY valid_from)
)
SELECT
    *, lead(valid_from) OVER (PARTITION BY source_system, magasin_id ORDER BY valid_from)
        AS valid_to,
    valid_to IS NULL AS is_current
FROM opened
