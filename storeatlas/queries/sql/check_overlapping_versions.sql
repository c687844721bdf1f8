WITH spans AS (
    SELECT magasin_id, source_system, valid_from, coalesce(valid_to, '9999-12-31 00:00:00+00')
    FROM dim_magasin
)
SELECT *
FROM spans one (magasin_id, source_system, period1_start, period1_end)
NATURAL JOIN spans other (magasin_id, source_system, period2_start, period2_end)
WHERE period1_start != period2_start AND period1_start < period2_end AND period2_start < period1_end
