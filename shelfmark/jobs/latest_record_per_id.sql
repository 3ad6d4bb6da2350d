-- One current row per harvest id with copy and variant counts.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY harvest_id ORDER BY mapped_at DESC, version DESC, title[1] DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY harvest_id) AS copies
  FROM mapped_records
), variants AS (
  SELECT harvest_id, count(*) AS variants FROM (SELECT DISTINCT * FROM mapped_records) GROUP BY ALL
)
SELECT r.harvest_id, collection_id, version, mapped_at, title, copies::BIGINT AS copies, v.variants::BIGINT AS variants
FROM ranked r JOIN variants v USING (harvest_id) WHERE rn = 1
