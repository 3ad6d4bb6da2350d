-- Records missing each required field per collection, with the three smallest harvest ids.
WITH r AS (
  SELECT collection_id, harvest_id, f FROM mapped_records,
  LATERAL (SELECT unnest([
    CASE WHEN local_id IS NULL OR local_id = '' THEN 'local_id' END,
    CASE WHEN title IS NULL OR len(list_filter(title, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0 THEN 'title' END,
    CASE WHEN type IS NULL OR len(list_filter(type, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0 THEN 'type' END,
    CASE WHEN rights IS NULL OR len(list_filter(rights, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0 THEN 'rights' END,
    CASE WHEN is_shown_at IS NULL OR is_shown_at = '' THEN 'is_shown_at' END,
    CASE WHEN is_shown_by IS NULL OR is_shown_by = '' THEN 'is_shown_by' END
  ]) AS f)
  WHERE f IS NOT NULL
), tot AS (SELECT collection_id, count(*)::BIGINT AS total FROM mapped_records GROUP BY ALL),
ex AS (
  SELECT collection_id, f, list_sort(list(harvest_id))[1:3] AS examples FROM (SELECT DISTINCT collection_id, f, harvest_id FROM r WHERE harvest_id IS NOT NULL) GROUP BY ALL
)
SELECT r.collection_id, r.f AS field, count(*)::BIGINT AS missing, any_value(tot.total) AS total,
       coalesce(any_value(ex.examples), []) AS examples
FROM r JOIN tot USING (collection_id) LEFT JOIN ex ON ex.collection_id = r.collection_id AND ex.f = r.f
GROUP BY r.collection_id, r.f
