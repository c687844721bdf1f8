SELECT possible_changes.*
FROM possible_changes LEFT JOIN store_comparisons USING (magasin_id, source_system)
WHERE differs_strictly IS NOT false
