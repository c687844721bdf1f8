SELECT * EXCLUDE (reopened)
    REPLACE (if(reopened, NULL, valid_to) AS valid_to, if(reopened, true, is_current) AS is_current)
FROM (SELECT *, valid_to > TIMESTAMPTZ '2025-10-01 00:00:00+00' AS reopened FROM dim_magasin)
WHERE valid_from <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
