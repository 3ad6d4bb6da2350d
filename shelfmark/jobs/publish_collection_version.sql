-- The index after publishing collection 285's newest mapped version at 2027-01-01 UTC.
WITH v AS (SELECT max(version) AS v FROM mapped_records WHERE collection_id = 285),
cand AS (
  SELECT DISTINCT coalesce(
      list_filter(list_transform(identifier, lambda x: regexp_extract(x, 'ark:/[0-9]{5}/[^/]*')), lambda x: x IS NOT NULL AND x <> '')[1],
      md5(harvest_id)) AS id, harvest_id
  FROM mapped_records WHERE collection_id = 285 AND version = (SELECT v FROM v)
), docs AS (SELECT id, max(harvest_id) AS harvest_id FROM cand GROUP BY id)
SELECT i.id, i.harvest_id, i.collection_id, i.version, i.indexed_at FROM index_docs i
WHERE i.id NOT IN (SELECT id FROM docs) AND NOT (i.collection_id = 285 AND i.version IS DISTINCT FROM (SELECT v FROM v))
UNION ALL
SELECT id, harvest_id, 285::BIGINT, (SELECT v FROM v), TIMESTAMPTZ '2027-01-01 00:00:00+00' FROM docs
