-- Admission of every record with the first failed rule.
WITH r AS (
  SELECT harvest_id, collection_id,
    (title IS NULL OR len(list_filter(title, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0) AS no_title,
    ((thumbnail_source IS NULL OR thumbnail_source.url IS NULL OR trim(thumbnail_source.url, E' \t\n\r') = '')
      AND (is_shown_by IS NULL OR trim(is_shown_by, E' \t\n\r') = '')) AS no_thumb,
    coalesce(len(list_filter(identifier, lambda x: regexp_matches(x, 'ark:/[0-9]{5}/'))) > 0, false) AS has_ark
  FROM mapped_records
)
SELECT harvest_id, collection_id,
  NOT (no_title OR no_thumb OR (collection_id % 3 = 0 AND NOT has_ark)) AS admitted,
  CASE WHEN no_title THEN 'no_title' WHEN no_thumb THEN 'no_thumbnail'
       WHEN collection_id % 3 = 0 AND NOT has_ark THEN 'no_ark' END AS reason
FROM r
