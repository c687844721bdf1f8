WITH last_verdicts AS (
    SELECT DISTINCT ON (source_system, id, code_insee) *
    FROM commune_reviews WHERE is_correct IS NOT NULL
    ORDER BY reviewed_at DESC, review_id DESC
),
truth AS (
    SELECT DISTINCT ON (v.source_system, id) v.source_system, magasin_id, code_insee
    FROM last_verdicts v
    JOIN one_row_per_store s ON s.source_system = v.source_system AND magasin_id = id
    WHERE is_correct
    ORDER BY reviewed_at DESC, review_id DESC
),
answers (method, source_system, magasin_id, answer) AS (
    SELECT 'by_city', source_system, magasin_id, code_insee_from_name FROM match_commune_by_city
    UNION ALL
    SELECT 'nearest', source_system, magasin_id, code_insee_from_gps FROM nearest_commune
    UNION ALL
    SELECT 'in_box', source_system, magasin_id, matched_code_insee FROM match_commune_in_box
    UNION ALL
    SELECT 'whole_name', feed, feed_id,
        first(matched_code_insee ORDER BY similarity_score DESC, matched_code_insee)
    FROM enriched_records GROUP BY feed, feed_id
)
SELECT
    method,
    (SELECT count(*) FROM truth) AS reviewed,
    count(answer) AS answered,
    count(*) FILTER (answer = code_insee) AS correct,
    100 * answered / nullif((SELECT count(*) FROM truth), 0) AS coverage_pct,
    100 * correct / nullif(answered, 0) AS precision_pct
FROM (SELECT unnest(['by_city', 'nearest', 'in_box', 'whole_name']) AS method)
LEFT JOIN (SELECT * FROM answers JOIN truth USING (source_system, magasin_id)) USING (method)
GROUP BY method
