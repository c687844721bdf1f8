SELECT * FROM merged_and_single_stores ANTI JOIN paired_stores USING (magasin_id)
