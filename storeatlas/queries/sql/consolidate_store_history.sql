WITH single AS (
    SELECT DISTINCT ON (magasin_id, source_system, valid_from) *
    FROM dim_magasin WHERE valid_to IS NULL OR valid_to > valid_from
    ORDER BY is_current DESC, magasin_key DESC
),
cut AS (
    SELECT * REPLACE (least(valid_to, lead(valid_from) OVER store) AS valid_to)
    FROM single
    WINDOW store AS (PARTITION BY magasin_id, source_system ORDER BY valid_from)
),
marked AS (
    SELECT *,
        lag((valid_to, nom_magasin, latitude, longitude, coords_dans_plage_france)) OVER store
            IS DISTINCT FROM (valid_from, nom_magasin, latitude, longitude, coords_dans_plage_france)
            AS opens
    FROM cut
    WINDOW store AS (PARTITION BY magasin_id, source_system ORDER BY valid_from)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY magasin_id, source_system, valid_from) AS series
    FROM marked
),
ends AS (SELECT series, last(valid_to ORDER BY valid_from) AS ending FROM numbered GROUP BY series)
SELECT numbered.* EXCLUDE (opens, series) REPLACE (ending AS valid_to, ending IS NULL AS is_current)
FROM numbered JOIN ends USING (series)
WHERE opens
