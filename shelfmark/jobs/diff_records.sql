-- Field-level changes between published records and their new mapping, order ignored.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id ORDER BY mapped_at DESC, title[1] DESC NULLS LAST) AS rn FROM mapped_records) WHERE rn = 1
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY harvest_id ORDER BY indexed_at DESC, id DESC) AS rn FROM index_docs WHERE harvest_id IS NOT NULL) WHERE rn = 1
), pairs AS (
  SELECT c.harvest_id, unnest([
    {'field': 'title', 'c': c.title, 'p': p.title}, {'field': 'creator', 'c': c.creator, 'p': p.creator},
    {'field': 'subject', 'c': c.subject, 'p': p.subject}, {'field': 'type', 'c': c.type, 'p': p.type},
    {'field': 'date', 'c': c.date, 'p': p.date}, {'field': 'description', 'c': c.description, 'p': p.description},
    {'field': 'rights', 'c': c.rights, 'p': p.rights}, {'field': 'language', 'c': c.language, 'p': p.language}]) AS f
  FROM c JOIN p USING (harvest_id)
), d AS (
  SELECT harvest_id, f.field AS field,
    list_sort(list_distinct(list_filter(coalesce(f.c, []), lambda x: x IS NOT NULL AND NOT list_contains(coalesce(f.p, []), x)))) AS added,
    list_sort(list_distinct(list_filter(coalesce(f.p, []), lambda x: x IS NOT NULL AND NOT list_contains(coalesce(f.c, []), x)))) AS removed
  FROM pairs
)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0
