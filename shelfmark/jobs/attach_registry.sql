-- Registry fields of every record: provider, collection, repositories and campuses.
WITH reg AS (
  SELECT id,
    CASE WHEN len(repository) > 0 THEN
      CASE WHEN len(repository[1].campus) > 0 THEN repository[1].campus[1].name || ', ' || repository[1].name ELSE repository[1].name END
    END AS data_provider,
    id::VARCHAR || '::' || name AS collection_data,
    list_transform(repository, lambda r: r.id) AS repository_ids,
    list_transform(repository, lambda r: r.name) AS repository_names,
    list_transform(repository, lambda r: CASE WHEN len(r.campus) > 0 THEN r.id || '::' || r.name || '::' || r.campus[1].name ELSE r.id || '::' || r.name END) AS repository_data,
    flatten(list_transform(repository, lambda r: coalesce(list_transform(r.campus, lambda c: c.id), []))) AS cids,
    flatten(list_transform(repository, lambda r: coalesce(list_transform(r.campus, lambda c: c.id || '::' || c.name), []))) AS cdata
  FROM collections
)
SELECT m.harvest_id, m.mapped_at, data_provider, collection_data, repository_ids, repository_names, repository_data,
  CASE WHEN len(cids) > 0 THEN cids END AS campus_ids, CASE WHEN len(cdata) > 0 THEN cdata END AS campus_data
FROM mapped_records m LEFT JOIN reg ON reg.id = m.collection_id
