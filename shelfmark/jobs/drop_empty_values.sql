-- Null and empty items removed from title, subject, date, type and language.
SELECT harvest_id, mapped_at,
  CASE WHEN len(list_filter(title, lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(title, lambda x: x IS NOT NULL AND x <> '') END AS title,
  CASE WHEN len(list_filter(subject, lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(subject, lambda x: x IS NOT NULL AND x <> '') END AS subject,
  CASE WHEN len(list_filter(date, lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(date, lambda x: x IS NOT NULL AND x <> '') END AS date,
  CASE WHEN len(list_filter(type, lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(type, lambda x: x IS NOT NULL AND x <> '') END AS type,
  CASE WHEN len(list_filter(language, lambda x: x IS NOT NULL AND x <> '')) > 0 THEN list_filter(language, lambda x: x IS NOT NULL AND x <> '') END AS language
FROM mapped_records
