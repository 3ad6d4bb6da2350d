-- Rights, type and title filled from the registry.
WITH reg AS (
  SELECT id,
    list_filter([trim(CASE rights_status WHEN 'CR' THEN 'copyrighted' WHEN 'PD' THEN 'public domain' WHEN 'UN' THEN 'copyright unknown' END),
                 trim(rights_statement)], lambda x: x IS NOT NULL AND x <> '') AS parts,
    CASE dcmi_type WHEN 'C' THEN 'Collection' WHEN 'D' THEN 'Dataset' WHEN 'E' THEN 'Event' WHEN 'I' THEN 'Image'
      WHEN 'F' THEN 'Moving Image' WHEN 'R' THEN 'Interactive Resource' WHEN 'V' THEN 'Service' WHEN 'S' THEN 'Software'
      WHEN 'A' THEN 'Sound' WHEN 'T' THEN 'Text' WHEN 'P' THEN 'Physical Object' END AS t
  FROM collections
)
SELECT m.harvest_id, m.mapped_at,
  CASE WHEN reg.id IS NOT NULL AND coalesce(len(m.rights), 0) = 0 THEN
    CASE WHEN len(parts) > 0 THEN parts ELSE ['Please contact the contributing institution for more information regarding the copyright status of this object.'] END
  ELSE m.rights END AS rights_filled,
  CASE WHEN reg.t IS NOT NULL THEN [reg.t] ELSE m.type END AS type_overwritten,
  CASE WHEN reg.id IS NOT NULL AND coalesce(len(m.title), 0) = 0 THEN ['Title unknown'] ELSE m.title END AS title_filled
FROM mapped_records m LEFT JOIN reg ON reg.id = m.collection_id
