-- Descriptions without values over 150 characters or empty ones.
SELECT harvest_id, mapped_at,
       CASE WHEN len(list_filter(description, lambda x: x IS NOT NULL AND x <> '' AND length(x) <= 150)) > 0
            THEN list_filter(description, lambda x: x IS NOT NULL AND x <> '' AND length(x) <= 150) END AS description
FROM mapped_records
