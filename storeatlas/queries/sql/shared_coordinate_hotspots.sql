SELECT
    latitude, longitude, count(*) AS stores,
    count(*) FILTER (source_system = 'TH') AS th_stores,
    count(*) FILTER (source_system = 'GI') AS gi_stores,
    count(DISTINCT upper(replace(trim(nom_magasin, ' '), 'ß', 'SS'))) AS distinct_names
FROM one_row_per_store
GROUP BY ALL
HAVING distinct_names > 1
