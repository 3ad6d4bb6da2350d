-- Rows, distinct records, pages, component records and exact repeats per collection version.
WITH d AS (SELECT DISTINCT * FROM mapped_records)
SELECT m.collection_id, m.version, count(*)::BIGINT AS rows, count(DISTINCT harvest_id)::BIGINT AS records,
       count(DISTINCT page_no)::BIGINT AS pages,
       count(DISTINCT harvest_id) FILTER (WHERE parent_id IS NOT NULL)::BIGINT AS children,
       (count(*) - (SELECT count(*) FROM d WHERE d.collection_id = m.collection_id AND d.version = m.version))::BIGINT AS repeated
FROM mapped_records m GROUP BY m.collection_id, m.version
