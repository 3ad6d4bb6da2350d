-- Blank sort titles filled and initial lineage added to every index row.
SELECT id, indexed_at,
       CASE WHEN sort_title IS NULL OR trim(sort_title, E' \t\n\r') = '' THEN '~title unknown' ELSE sort_title END AS sort_title,
       version AS lineage_version,
       CASE WHEN version = 'initial' THEN 0 END::INT AS lineage_page,
       (sort_title IS NULL OR trim(sort_title, E' \t\n\r') = '' OR coalesce(version = 'initial', false)) AS changed
FROM index_docs
