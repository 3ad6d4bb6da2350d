-- Records by media type per collection, plus an 'all' row, with thumbnail errors and warnings.
WITH b AS (
  SELECT collection_id, coalesce(media_source.mimetype, 'none') AS mt, parent_id IS NOT NULL AS child,
         (thumbnail_source.url IS NULL AND is_shown_by IS NULL) AS missing,
         coalesce(len(list_filter(type, lambda x: lower(trim(x)) = 'sound')) > 0, false) AS sound
  FROM mapped_records
), g AS (
  SELECT collection_id, mt AS media_mimetype, child, missing, sound FROM b
  UNION ALL SELECT collection_id, 'all', child, missing, sound FROM b
)
SELECT collection_id, media_mimetype, count(*)::BIGINT AS records, count(*) FILTER (WHERE child)::BIGINT AS children,
       count(*) FILTER (WHERE missing)::BIGINT AS missing_thumbnail,
       count(*) FILTER (WHERE missing AND sound)::BIGINT AS warnings,
       count(*) FILTER (WHERE missing AND NOT sound)::BIGINT AS errors
FROM g GROUP BY collection_id, media_mimetype
