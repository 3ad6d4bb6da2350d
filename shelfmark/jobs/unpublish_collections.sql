-- Index rows of collections 285 and 322 removed, counted per collection version.
SELECT collection_id, version, count(*)::BIGINT AS rows_removed FROM index_docs
WHERE collection_id IN (285, 322) GROUP BY ALL
