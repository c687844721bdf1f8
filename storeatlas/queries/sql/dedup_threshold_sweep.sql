WITH verdicts AS (
    SELECT DISTINCT ON (th_id, gi_id) * FROM pair_reviews
    WHERE same_store IS NOT NULL
    ORDER BY reviewed_at DESC, review_id DESC
),
measured AS (
    SELECT
        same_store,
        similarity(th.spelt, gi.spelt) AS alike,
        haversine(th.lat, th.lon, gi.lat, gi.lon) AS km
    FROM verdicts
    JOIN comparable_stores th ON th.source_system = 'TH' AND th.id = th_id
    JOIN comparable_stores gi ON gi.source_system = 'GI' AND gi.id = gi_id
),
grid AS (
    SELECT *, unnest([100, 300, 500, 1000]) AS max_distance_m
    FROM unnest([70, 75, 80, 85, 90, 95]) percentages (min_similarity_pct)
),
outcomes AS (
    SELECT
        *, (alike >= min_similarity_pct / 100 AND km <= max_distance_m / 1000) IS true AS predicted
    FROM grid LEFT JOIN measured ON true
)
SELECT
    min_similarity_pct, max_distance_m,
    count(*) FILTER (predicted AND same_store) AS true_positives,
    count(*) FILTER (predicted AND NOT same_store) AS false_positives,
    count(*) FILTER (NOT predicted AND same_store) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT same_store) AS true_negatives,
    avg(same_store::INT) FILTER (predicted) AS pair_precision,
    avg(predicted::INT) FILTER (same_store) AS pair_recall
FROM outcomes
GROUP BY ALL
