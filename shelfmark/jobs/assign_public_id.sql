-- Public id of every mapped record: first ARK, the local id for asset sources, else an MD5.
WITH r AS (
  SELECT m.harvest_id, m.collection_id, m.local_id, c.harvest_type,
    list_filter(list_transform(m.identifier, lambda x: regexp_extract(x, 'ark:/[0-9]{5}/[^/|\s]*')), lambda x: x IS NOT NULL AND x <> '')[1] AS ark
  FROM mapped_records m LEFT JOIN collections c ON c.id = m.collection_id
)
SELECT harvest_id, collection_id,
  coalesce(ark,
    CASE WHEN harvest_type = 'nuxeo' AND local_id IS NOT NULL AND local_id <> '' THEN local_id END,
    CASE WHEN local_id IS NOT NULL AND local_id <> '' THEN md5(collection_id::VARCHAR || '--' || local_id) END) AS id
FROM r
