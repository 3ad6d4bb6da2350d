-- Decade facets from the first date value, as of 2026.
WITH y AS (
  SELECT harvest_id, mapped_at,
    list_filter(list_transform(list_filter(string_split_regex(coalesce(date[1], ''), '[^0-9]+'), lambda s: length(s) = 4), lambda s: s::INT), lambda v: v BETWEEN 1000 AND 2026) AS ys
  FROM mapped_records
)
SELECT harvest_id, mapped_at,
  CASE WHEN len(ys) = 0 THEN ['unknown']
  ELSE list_transform(range((list_min(ys) // 10) * 10, (list_max(ys) // 10) * 10 + 1, 10), lambda d: d::VARCHAR || 's') END AS facet_decade
FROM y
