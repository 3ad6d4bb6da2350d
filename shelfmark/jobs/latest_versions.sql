-- Newest raw version per collection and the newest mapped version made from it.
WITH raw AS (
  SELECT collection_id, max(version) AS raw_version FROM snapshots WHERE stage = 'vernacular_metadata' GROUP BY collection_id
)
SELECT r.collection_id, r.raw_version,
       (SELECT max(s.version) FROM snapshots s
         WHERE s.collection_id = r.collection_id AND s.stage = 'mapped_metadata' AND s.parent_version = r.raw_version) AS mapped_version
FROM raw r
