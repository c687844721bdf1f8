WITH marked AS (
    SELECT *, is_current AND EXISTS (
        FROM publish_current_stores other
        WHERE other.magasin_id = own.magasin_id AND other.source_system = own.source_system
            AND (other.valid_from, other.magasin_key) > (own.valid_from, own.magasin_key)
    ) AS repaired
    FROM dim_magasin own
)
SELECT * REPLACE (is_current AND NOT repaired AS is_current) FROM marked
