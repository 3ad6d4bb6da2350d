-- Pages of each collection's most recent harvested version, once each, with sizes.
WITH latest AS (SELECT collection_id, max(version) AS version FROM oai_pages GROUP BY collection_id),
pages AS (
  SELECT DISTINCT ON (collection_id, version, page_no) p.collection_id, p.version, p.page_no, p.body
  FROM oai_pages p JOIN latest USING (collection_id, version)
)
SELECT collection_id, version, page_no,
       len(regexp_extract_all(body, '<(?:[A-Za-z_][\w.\-]*:)?record[\s>/]'))::BIGINT AS record_elements,
       length(body)::BIGINT AS body_chars
FROM pages
