-- Every non-ASCII capital in any name, and as many one-byte characters that no capital text has.
WITH names AS (
    SELECT name FROM th_magasins
    UNION SELECT name FROM gi_magasins
    UNION SELECT name FROM feed_updates
    UNION SELECT nom_standard FROM communes
    UNION SELECT csv_line FROM commune_file
    UNION SELECT nom_magasin FROM dim_magasin
)
SELECT
    coalesce(string_agg(DISTINCT letter, ''), '') AS wide,
    'abcdefghijklmnopqrstuvwxyz' AS narrow
FROM (SELECT unnest(regexp_extract_all(upper(name), '[^[:ascii:]]')) AS letter FROM names)
