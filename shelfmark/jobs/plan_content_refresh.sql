-- Whether each content request can reuse a stored file (as of 2026-12-31 UTC).
WITH req AS (
  SELECT DISTINCT collection_id, media_source.url AS url, 'media' AS component FROM mapped_records WHERE media_source.url IS NOT NULL
  UNION SELECT DISTINCT collection_id, thumbnail_source.url, 'thumbnail' FROM mapped_records WHERE thumbnail_source.url IS NOT NULL
), head AS (
  SELECT url, arg_max(etag, (probed_at, etag, last_modified)) AS etag, arg_max(last_modified, (probed_at, etag, last_modified)) AS lm
  FROM probes GROUP BY url
), hits AS (
  SELECT r.collection_id, r.url, r.component, arg_max(c.path, (c.created_at, c.cache_id)) AS path, arg_max(c.md5, (c.created_at, c.cache_id)) AS md5
  FROM req r LEFT JOIN head h ON h.url = r.url
  JOIN content_cache c ON c.collection_id = r.collection_id AND c.url = r.url AND c.component = r.component
   AND c.path IS NOT NULL AND c.etag IS NOT DISTINCT FROM h.etag AND c.last_modified IS NOT DISTINCT FROM h.lm
   AND (h.etag IS NOT NULL OR h.lm IS NOT NULL OR c.created_at >= TIMESTAMPTZ '2026-12-24 00:00:00+00')
  GROUP BY ALL
)
SELECT r.collection_id, r.url, r.component, hits.path IS NOT NULL AS hit, hits.path AS cache_path, hits.md5
FROM req r LEFT JOIN hits USING (collection_id, url, component)
