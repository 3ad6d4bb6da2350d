-- Media and thumbnail requests of every record, rejecting credentials over plain HTTP.
WITH req AS (
  SELECT harvest_id, mapped_at, collection_id, 'media' AS component, media_source.url AS url,
         coalesce(media_source.filename, regexp_extract(split_part(media_source.url, '?', 1), '[^/]*$')) AS filename,
         media_source.mimetype AS mimetype
  FROM mapped_records WHERE media_source.url IS NOT NULL
  UNION ALL
  SELECT harvest_id, mapped_at, collection_id, 'thumbnail', coalesce(thumbnail_source.url, is_shown_by),
         regexp_extract(split_part(coalesce(thumbnail_source.url, is_shown_by), '?', 1), '[^/]*$'),
         CASE WHEN thumbnail_source.url IS NOT NULL THEN thumbnail_source.mimetype END
  FROM mapped_records WHERE coalesce(thumbnail_source.url, is_shown_by) IS NOT NULL
)
SELECT *, regexp_matches(url, '^[hH][tT][tT][pP]://[^/?#]*@') AS rejected FROM req
