-- Each deduplicated store once for every feed record behind it.
SELECT *, 'TH' AS feed, unnest(string_split(original_th_id, ','))::BIGINT AS feed_id
FROM dedup_stores
UNION ALL
SELECT *, 'GI', unnest(string_split(original_gi_id, ','))::BIGINT FROM dedup_stores
