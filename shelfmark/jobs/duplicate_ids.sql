-- Public ids repeated in the index, most frequent first, with the surplus.
SELECT id, count(*)::BIGINT AS occurrences, (count(*) - 1)::BIGINT AS surplus,
       count(DISTINCT collection_id)::BIGINT AS collections,
       row_number() OVER (ORDER BY count(*) DESC, id)::INT AS rank
FROM index_docs GROUP BY id HAVING count(*) >= 2
