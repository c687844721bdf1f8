WITH asked AS MATERIALIZED (
    SELECT magasin_key, latitude, longitude, spelling(nom_magasin) AS store_spelling
    FROM dim_magasin
    WHERE is_current AND nom_magasin IS NOT NULL AND latitude + longitude IS NOT NULL
),
offered AS MATERIALIZED (SELECT *, spelling(nom_standard) AS commune_spelling FROM clean_edition),
best AS (
    SELECT DISTINCT ON (magasin_key)
        magasin_key,
        similarity(store_spelling, commune_spelling) AS score,
        haversine(latitude, longitude, latitude_centre, longitude_centre) AS km,
        nom_standard, code_postal, dep_nom, reg_nom
    FROM asked, offered
    WHERE score > 0.3
    ORDER BY score DESC, km, code_insee
),
refreshed AS (
    SELECT d.* REPLACE (
        nom_standard AS commune_nom, b.code_postal AS code_postal, b.dep_nom AS dep_nom,
        b.reg_nom AS reg_nom, score >= 0.7 AND km <= 50 AS match_fiable,
        km > 50 AS coords_correction_requise
    )
    FROM dim_magasin d JOIN best b USING (magasin_key)
)
SELECT *, 'updated' AS outcome FROM (SELECT * FROM refreshed EXCEPT SELECT * FROM dim_magasin)
UNION ALL
SELECT *, 'same' FROM (SELECT * FROM refreshed INTERSECT SELECT * FROM dim_magasin)
UNION ALL
SELECT *, if(magasin_key IN (SELECT magasin_key FROM asked), 'unmatched', 'skipped')
FROM dim_magasin ANTI JOIN best USING (magasin_key)
