SELECT DISTINCT ON (update_id)
    update_id, u.source_system, id, changed_at, magasin_key, nom_magasin, commune_nom, reg_nom
FROM feed_updates u LEFT JOIN dim_magasin d
    ON d.source_system = u.source_system AND magasin_id = id::VARCHAR
    AND valid_from <= changed_at AND changed_at < coalesce(valid_to, 'infinity')
ORDER BY valid_from DESC, magasin_key DESC
