-- Each feed record beside every enriched store that was made from it.
SELECT feed, feed_id, e.*
FROM enrich_stores e JOIN store_origins USING (magasin_id, source_system)
