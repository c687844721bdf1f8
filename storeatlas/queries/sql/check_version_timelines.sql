WITH versions AS (
    SELECT
        *, (nom_magasin, latitude, longitude, coords_dans_plage_france) AS state,
        lag(state) OVER earlier AS state_before,
        max(coalesce(valid_to, 'infinity')) OVER earlier AS covered_until
    FROM dim_magasin
    WINDOW earlier AS (
        PARTITION BY magasin_id, source_system ORDER BY valid_from, magasin_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
tests AS (
    SELECT
        magasin_key, magasin_id, source_system, valid_from,
        valid_from > covered_until AS gap_before,
        NOT gap_before AND state IS NOT DISTINCT FROM state_before AS changes_nothing,
        valid_from > valid_to AS ends_before_start,
        valid_to IS NULL AND NOT is_current AS open_but_not_current,
        valid_to IS NOT NULL AND is_current AS current_but_closed
    FROM versions
)
SELECT * EXCLUDE (found)
FROM tests UNPIVOT (found FOR fault IN (
    gap_before, changes_nothing, ends_before_start, open_but_not_current, current_but_closed
))
WHERE found
