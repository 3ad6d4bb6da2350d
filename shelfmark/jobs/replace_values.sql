-- Titles with bracketed text removed, and with '???' replaced by 'Untitled'.
SELECT harvest_id, mapped_at,
  list_transform(title, lambda x: trim(regexp_replace(x, '\[.*?\]', '', 'g'), E' \t\n\r\x0b\x0c')) AS title_regex,
  list_transform(title, lambda x: trim(replace(x, '???', 'Untitled'), E' \t\n\r\x0b\x0c')) AS title_literal
FROM mapped_records
