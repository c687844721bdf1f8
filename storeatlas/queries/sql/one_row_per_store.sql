SELECT DISTINCT ON (source_system, magasin_id)
    *, count(*) OVER (PARTITION BY source_system, magasin_id) AS copies
FROM stage_and_merge_feeds
ORDER BY nom_magasin NULLS LAST, latitude, longitude
