-- The commune file reduced to one located row per code.
SELECT DISTINCT ON (code_insee) * EXCLUDE (line_no)
FROM load_commune_file
WHERE latitude_centre + longitude_centre IS NOT NULL
ORDER BY ALL NULLS LAST
