WITH runs AS (
    SELECT DISTINCT timezone('UTC', (timezone('UTC', source_loaded_at)::DATE + 1)::TIMESTAMP)
        AS valid_from
    FROM complete_records
),
seen AS (
    SELECT DISTINCT ON (source_system, magasin_id, valid_from)
        source_system, magasin_id, nom_magasin, latitude, longitude, valid_from
    FROM complete_records JOIN runs ON source_loaded_at < valid_from
    ORDER BY changed_at DESC, update_id DESC
),
opened AS (
    SELECT * FROM seen
    QUALIFY (nom_magasin, latitude, longitude)
        IS DISTINCT FROM lag((nom_magasin, latitude, longitude))
        OVER (PARTITION BY source_system, magasin_id ORDER BY valid_from)
)
SELECT
    *, lead(valid_from) OVER (PARTITION BY source_system, magasin_id ORDER BY valid_from)
        AS valid_to,
    valid_to IS NULL AS is_current
FROM opened
