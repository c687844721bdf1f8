SELECT possible_changes.*
FROM possible_changes JOIN classify_store_changes USING (magasin_id, source_system)
WHERE change_type != 'NO_CHANGE'
