-- Each collection's records numbered by (harvest_id, mapped_at) and cut into pages of 100.
SELECT collection_id, harvest_id, mapped_at, rn::BIGINT AS row_no, ((rn - 1) // 100)::BIGINT AS page, ((rn - 1) % 100)::INT AS slot
FROM (SELECT collection_id, harvest_id, mapped_at,
             row_number() OVER (PARTITION BY collection_id ORDER BY harvest_id, mapped_at) AS rn FROM mapped_records)
