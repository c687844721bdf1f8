SELECT source_system, id AS magasin_id, name AS nom_magasin, city AS ville_extraite
FROM feed_rows LEFT JOIN name_cities USING (name)
