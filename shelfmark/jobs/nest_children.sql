-- Each parent's children with position, order and first title.
WITH d AS (SELECT DISTINCT * FROM mapped_records),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id ORDER BY mapped_at DESC, title DESC) AS rn FROM d) WHERE rn = 1
), links AS (
  SELECT p.harvest_id AS parent_harvest_id, c.harvest_id AS child_harvest_id, c.pos AS child_pos, c.title[1] AS child_title
  FROM cur c JOIN cur p ON c.parent_id IS NOT NULL AND p.collection_id = c.collection_id AND p.version = c.version AND p.local_id = c.parent_id
)
SELECT parent_harvest_id, child_harvest_id, child_pos,
  row_number() OVER (PARTITION BY parent_harvest_id ORDER BY child_pos NULLS LAST, child_harvest_id)::INT AS child_order, child_title
FROM links
