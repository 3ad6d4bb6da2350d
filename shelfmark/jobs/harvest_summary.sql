-- Pages, live and deleted records of each collection's latest harvest against the expected count.
WITH pages AS (
  SELECT DISTINCT ON (collection_id, version, page_no) collection_id, version, page_no, body FROM oai_pages
), latest AS (
  SELECT collection_id, max(version) AS version FROM oai_pages GROUP BY collection_id
), counted AS (
  SELECT p.collection_id, p.version,
         len(regexp_extract_all(body, '<(?:[A-Za-z_][\w.\-]*:)?record[\s>/]')) AS n,
         len(regexp_extract_all(body, '<(?:[A-Za-z_][\w.\-]*:)?header\s[^>]*status\s*=\s*["'']deleted["'']')) AS d
  FROM pages p JOIN latest l USING (collection_id, version)
), per AS (
  SELECT collection_id, version, count(*) AS pages, sum(n - d) AS records, sum(d) AS deleted
  FROM counted GROUP BY collection_id, version
)
SELECT per.collection_id, version, pages::BIGINT AS pages, records::BIGINT AS records, deleted::BIGINT AS deleted,
       c.expected_count,
       CASE WHEN c.expected_count IS NULL THEN NULL
            WHEN records > c.expected_count THEN 'new'
            WHEN records < c.expected_count THEN 'lost' ELSE 'same' END AS status
FROM per LEFT JOIN collections c ON c.id = per.collection_id
