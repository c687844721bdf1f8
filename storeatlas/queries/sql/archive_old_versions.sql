SELECT *, if(NOT is_current AND valid_to < '2023-11-10 06:00:00+00', 'archive', 'live') AS tier
FROM dim_magasin
