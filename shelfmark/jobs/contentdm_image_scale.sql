-- Image request scale from the probed pixel size, or the thumbnail when height is zero.
WITH p AS (
  SELECT url, arg_max(status, (probed_at, status)) AS status, arg_max(width, (probed_at, status)) AS w, arg_max(height, (probed_at, status)) AS h
  FROM probes GROUP BY url
)
SELECT m.harvest_id, m.mapped_at,
  CASE WHEN p.status = 200 AND p.w > 0 AND p.h > 0 THEN least(100, floor(1024.0 / greatest(p.w, p.h) * 100))::INT END AS scale,
  coalesce(p.status = 200 AND p.h = 0, false) AS use_thumbnail
FROM mapped_records m LEFT JOIN p ON p.url = m.is_shown_by
