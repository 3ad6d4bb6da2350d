-- Ready OAI collections by id, skipping two, at most one hundred.
SELECT id, name, mapper_type, pos::INT AS position FROM (
  SELECT id, name, mapper_type, row_number() OVER (ORDER BY id) AS pos
  FROM collections WHERE ready AND harvest_type = 'oai'
) WHERE pos > 2 AND pos <= 102
