SELECT
    line_no, fields[1] AS code_insee, fields[2] AS nom_standard, fields[3] AS code_postal,
    fields[4] AS dep_code, fields[5] AS dep_nom, fields[6] AS reg_code, fields[7] AS reg_nom,
    fields[8]::DOUBLE AS latitude_centre, fields[9]::DOUBLE AS longitude_centre
FROM commune_lines
WHERE problem IS NULL
