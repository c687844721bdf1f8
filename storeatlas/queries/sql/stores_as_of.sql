SELECT * FROM dim_magasin
WHERE valid_from <= '2024-06-01 00:00:00+00' AND (valid_to <= '2024-06-01 00:00:00+00') IS NOT true
