-- Image URL per record: is_shown_by if its latest probe answered 200, else the thumbnail URL.
WITH p AS (
  SELECT url, arg_max(status, (probed_at, status, width)) AS status, arg_max(width, (probed_at, status, width)) AS width,
         arg_max(height, (probed_at, status, width)) AS height
  FROM probes GROUP BY url
), r AS (
  SELECT m.harvest_id, m.mapped_at,
    CASE WHEN pp.status = 200 THEN m.is_shown_by ELSE m.thumbnail_source.url END AS image_url,
    CASE WHEN pp.status = 200 THEN pp.width WHEN fp.status = 200 THEN fp.width END AS w,
    CASE WHEN pp.status = 200 THEN pp.height WHEN fp.status = 200 THEN fp.height END AS h
  FROM mapped_records m LEFT JOIN p pp ON pp.url = m.is_shown_by LEFT JOIN p fp ON fp.url = m.thumbnail_source.url
)
SELECT harvest_id, mapped_at, image_url, CASE WHEN image_url IS NOT NULL THEN w END AS width, CASE WHEN image_url IS NOT NULL THEN h END AS height FROM r
