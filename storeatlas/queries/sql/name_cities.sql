-- The city in every name that a feed or a delivered record has.
WITH names AS (SELECT name FROM feed_rows UNION SELECT name FROM feed_updates),
readings AS (
    SELECT name, [
        regexp_extract(name, '^' || opening || '([A-ZÀ-ÿ][A-ZÀ-ÿ \-'']+)$', 1)
        FOR opening IN ['- ', '[A-Z]+ ', '']
    ] AS phrases
    FROM names
)
SELECT name, upper(replace(trim([p FOR p IN phrases IF p != ''][1], ' '), 'ß', 'SS')) AS city
FROM readings
