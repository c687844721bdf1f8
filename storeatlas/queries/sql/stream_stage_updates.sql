SELECT
    * EXCLUDE (source_loaded_at),
    in_mainland(latitude, longitude) AS coords_dans_plage_france,
    0 IN (latitude % 1, longitude % 1) AS coords_arrondies
FROM complete_records
