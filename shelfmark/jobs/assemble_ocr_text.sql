-- Text of each successful extraction job from its lines above confidence 50.
WITH ok AS (SELECT DISTINCT path FROM ocr_blocks WHERE status = 'SUCCEEDED'),
l AS (
  SELECT path, string_agg(text, ' ' ORDER BY page, pos, block_id) AS text, count(*)::BIGINT AS lines
  FROM ocr_blocks WHERE block_type = 'LINE' AND confidence > 50 AND text IS NOT NULL GROUP BY path
)
SELECT ok.path, try_cast(split_part(ok.path, '/', 2) AS BIGINT) AS collection_id, split_part(ok.path, '/', 3) AS record_key,
       coalesce(l.text, '') AS text, coalesce(l.lines, 0)::BIGINT AS lines
FROM ok LEFT JOIN l USING (path)
