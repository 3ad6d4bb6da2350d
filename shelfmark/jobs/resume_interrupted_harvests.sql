-- Harvests whose last page still carries a resumption token.
WITH pages AS (
  SELECT DISTINCT ON (collection_id, version, page_no) collection_id, version, page_no, body FROM oai_pages
), tok AS (
  SELECT collection_id, version, page_no,
         len(regexp_extract_all(body, '<(?:[A-Za-z_][\w.\-]*:)?record[\s>/]')) AS n,
         trim(regexp_extract(body, '<resumptionToken[^>]*>([^<]*)</', 1)) AS token
  FROM pages
)
SELECT collection_id, version, count(*)::BIGINT AS pages_fetched, max(page_no) AS last_page_no,
       sum(n)::BIGINT AS records_fetched, arg_max(token, page_no) AS resume_token
FROM tok GROUP BY collection_id, version
HAVING arg_max(token, page_no) <> ''
