-- One finding per record and failed required-field rule.
WITH r AS (
  SELECT harvest_id, mapped_at, collection_id,
    (local_id IS NULL OR trim(local_id, E' \t\n\r') = '') AS no_local,
    (title IS NULL OR len(list_filter(title, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0) AS no_title,
    ((rights IS NULL OR len(list_filter(rights, lambda x: x IS NOT NULL AND trim(x, E' \t\n\r') <> '')) = 0)
       AND (rights_uri IS NULL OR trim(rights_uri, E' \t\n\r') = '')) AS no_rights,
    (is_shown_at IS NULL OR trim(is_shown_at, E' \t\n\r') = '') AS no_at,
    is_shown_at
  FROM mapped_records
)
SELECT harvest_id, mapped_at, collection_id, 'local_id_required' AS rule, 'local_id' AS field, 'ERROR' AS level FROM r WHERE no_local
UNION ALL SELECT harvest_id, mapped_at, collection_id, 'title_required', 'title', 'ERROR' FROM r WHERE no_title
UNION ALL SELECT harvest_id, mapped_at, collection_id, 'rights_required', 'rights', 'ERROR' FROM r WHERE no_rights
UNION ALL SELECT harvest_id, mapped_at, collection_id, 'is_shown_at_required', 'is_shown_at', 'ERROR' FROM r WHERE no_at
UNION ALL SELECT harvest_id, mapped_at, collection_id, 'is_shown_at_form', 'is_shown_at', 'ERROR' FROM r
  WHERE NOT no_at AND NOT (starts_with(is_shown_at, 'http://') OR starts_with(is_shown_at, 'https://'))
