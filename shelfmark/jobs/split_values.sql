-- Subjects split on ';', trimmed, without blanks or repeats.
WITH j AS (SELECT harvest_id, mapped_at, subject, array_to_string(list_filter(subject, lambda x: x IS NOT NULL), ';') AS joined FROM mapped_records),
s AS (
  SELECT *, list_filter(list_transform(string_split(joined, ';'), lambda x: trim(x, E' \t\n\r\x0b\x0c')), lambda x: x <> '') AS pieces FROM j
)
SELECT harvest_id, mapped_at,
  CASE WHEN subject IS NULL OR len(subject) = 0 THEN NULL
       WHEN NOT contains(joined, ';') THEN subject
       ELSE CASE WHEN len(pieces) > 0 THEN list_filter(pieces, lambda x, i: list_position(pieces, x) = i) END END AS subject
FROM s
