-- Parents with their ordered children and a thumbnail taken from the first child when missing.
WITH d AS (SELECT DISTINCT * FROM mapped_records),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id ORDER BY mapped_at DESC, title DESC) AS rn FROM d) WHERE rn = 1
), links AS (
  SELECT p.harvest_id AS parent, c.harvest_id AS child, c.pos, c.thumbnail_source.url AS turl
  FROM cur c JOIN cur p ON c.parent_id IS NOT NULL AND p.collection_id = c.collection_id AND p.version = c.version AND p.local_id = c.parent_id
), kids AS (
  SELECT parent, list(child ORDER BY pos NULLS LAST, child) AS children,
         list(turl ORDER BY pos NULLS LAST, child) FILTER (WHERE turl IS NOT NULL) AS turls
  FROM links GROUP BY parent
)
SELECT cur.harvest_id, cur.collection_id, kids.children, coalesce(cur.thumbnail_source.url, kids.turls[1]) AS thumbnail_url
FROM cur LEFT JOIN kids ON kids.parent = cur.harvest_id WHERE cur.parent_id IS NULL
