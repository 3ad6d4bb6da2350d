-- Checksum, size, storage path and stored type of each downloaded file.
WITH req AS (
  SELECT harvest_id, mapped_at, collection_id, 'media' AS component, media_source.url AS url,
         coalesce(media_source.filename, regexp_extract(split_part(media_source.url, '?', 1), '[^/]*$')) AS filename,
         media_source.mimetype AS mimetype
  FROM mapped_records WHERE media_source.url IS NOT NULL
  UNION ALL
  SELECT harvest_id, mapped_at, collection_id, 'thumbnail', coalesce(thumbnail_source.url, is_shown_by),
         regexp_extract(split_part(coalesce(thumbnail_source.url, is_shown_by), '?', 1), '[^/]*$'),
         coalesce(CASE WHEN thumbnail_source.url IS NOT NULL THEN thumbnail_source.mimetype END, 'image/jpeg')
  FROM mapped_records WHERE coalesce(thumbnail_source.url, is_shown_by) IS NOT NULL
), j AS (
  SELECT r.*, md5(b.content) AS md5, octet_length(b.content)::BIGINT AS size
  FROM req r JOIN file_blobs b ON b.url = r.url
  WHERE NOT regexp_matches(r.url, '^[hH][tT][tT][pP]://[^/?#]*@')
)
SELECT harvest_id, mapped_at, component, url, md5, size,
  CASE WHEN component = 'media' AND mimetype IN ('image/jpeg','image/gif','image/tiff','image/png','image/jp2','image/jpx','image/jpm')
         THEN 'jp2/' || collection_id || '/' || CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$') THEN regexp_replace(filename, '\.[^.]*$', '') ELSE filename END || '.jp2'
       WHEN component = 'media' THEN 'media/' || collection_id || '/' || filename
       WHEN mimetype IN ('image/jpeg','image/png','application/pdf','video/mp4','video/quicktime') THEN 'thumbnails/' || collection_id || '/' || md5
  END AS path,
  CASE WHEN component = 'media' AND mimetype IN ('image/jpeg','image/gif','image/tiff','image/png','image/jp2','image/jpx','image/jpm') THEN 'image/jp2'
       WHEN component = 'media' THEN mimetype
       WHEN mimetype IN ('image/jpeg','image/png','application/pdf','video/mp4','video/quicktime') THEN 'image/jpeg' END AS stored_mimetype
FROM j
