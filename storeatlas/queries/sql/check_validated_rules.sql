WITH counts (rule, column_name, failures) AS (
    SELECT 'row_count', '*', (count(*) NOT BETWEEN 60000 AND 70000)::BIGINT FROM validate_store_gps
    UNION ALL
    SELECT 'accepted_values', 'niveau_anomalie_gps', count(*) FROM validate_store_gps
    WHERE niveau_anomalie_gps NOT IN ('CRITIQUE', 'MAJEURE', 'MINEURE', 'OK')
    UNION ALL
    SELECT 'not_null', 'ville_extraite', count(*) FROM validate_store_gps
    WHERE ville_extraite IS NULL AND contains(nom_magasin, '-')
)
SELECT rule, column_name, 'error' AS severity, failures,
    if(failures = 0, 'pass', severity) AS status
FROM counts
