SELECT magasin_id, source_system FROM enrich_stores
EXCEPT
SELECT magasin_id, source_system FROM publish_current_stores
