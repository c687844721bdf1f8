-- All rows of the commune list that have a centre.
SELECT *, spelling(nom_standard) AS commune_spelling
FROM communes
WHERE latitude_centre + longitude_centre IS NOT NULL
