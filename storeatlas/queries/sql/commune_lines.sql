-- The data lines of the commune file, cut into fields, each with its first problem.
WITH cut AS (
    SELECT line_no, csv_line, regexp_extract_all(csv_line || ',', '(?:"[^"]*"|[^",])*,') AS pieces
    FROM commune_file
    WHERE csv_line != ''
),
unquoted AS (
    SELECT *, [
        nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
        FOR piece IN pieces
    ] AS fields
    FROM cut
)
SELECT line_no, csv_line, fields, CASE
    WHEN array_to_string(pieces, '') != csv_line || ',' THEN 'unclosed_quote'
    WHEN len(fields) != 9 THEN 'field_count'
    WHEN fields[1] IS NULL THEN 'missing_code'
    WHEN fields[2] IS NULL THEN 'missing_name'
    WHEN fields[8] NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'bad_latitude'
    WHEN fields[9] NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'bad_longitude'
END AS problem
FROM unquoted
WHERE fields[1] IS DISTINCT FROM 'code_insee'
