WITH same AS (SELECT * FROM clean_edition INTERSECT SELECT * FROM clean_communes)
SELECT *, CASE
    WHEN code_insee IN (SELECT code_insee FROM same) THEN 'same'
    WHEN code_insee IN (SELECT code_insee FROM clean_communes) THEN 'changed'
    ELSE 'added'
END AS change_type
FROM clean_edition
UNION ALL
SELECT *, 'retired' FROM clean_communes ANTI JOIN clean_edition USING (code_insee)
