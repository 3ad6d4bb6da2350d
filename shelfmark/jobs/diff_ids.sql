-- Harvest ids dropped since publication or new in the candidate harvest.
WITH cand AS (SELECT harvest_id, min(collection_id) AS cid FROM mapped_records GROUP BY ALL),
pub AS (
  SELECT harvest_id, min(collection_id) AS cid FROM index_docs
  WHERE harvest_id IS NOT NULL AND collection_id IN (SELECT collection_id FROM mapped_records) GROUP BY ALL
)
SELECT coalesce(c.harvest_id, p.harvest_id) AS harvest_id, coalesce(c.cid, p.cid) AS collection_id,
       CASE WHEN c.harvest_id IS NULL THEN 'dropped' ELSE 'new' END AS status
FROM cand c FULL OUTER JOIN pub p ON c.harvest_id = p.harvest_id
WHERE c.harvest_id IS NULL OR p.harvest_id IS NULL
