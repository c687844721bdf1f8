SELECT DISTINCT ON (code_insee) *
FROM communes
WHERE latitude_centre + longitude_centre IS NOT NULL
ORDER BY ALL NULLS LAST
