-- Top three type values per collection of the index, with version counts.
WITH v AS (SELECT collection_id, unnest(type) AS value FROM index_docs),
c AS (SELECT collection_id, value, count(*)::BIGINT AS count FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY collection_id ORDER BY count DESC, value)::INT AS rank FROM c),
ver AS (SELECT collection_id, count(DISTINCT version)::BIGINT AS versions FROM index_docs GROUP BY ALL)
SELECT r.collection_id, value, count, rank, versions, versions > 1 AS mixed
FROM r JOIN ver USING (collection_id) WHERE rank <= 3
