SELECT * FROM dim_magasin ANTI JOIN dimension_change_set USING (magasin_key)
UNION ALL
SELECT * FROM dimension_change_set
