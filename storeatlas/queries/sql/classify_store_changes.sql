SELECT
    magasin_id, source_system,
    if(existing_key IS NULL, 'INSERT', if(differs, 'UPDATE', 'NO_CHANGE')) AS change_type,
    existing_key
FROM store_comparisons
