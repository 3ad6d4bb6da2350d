-- Contributors copied into creators, appended always or only when creators are absent.
SELECT harvest_id, mapped_at,
       CASE WHEN len(coalesce(creator, []) || coalesce(contributor, [])) > 0
            THEN coalesce(creator, []) || coalesce(contributor, []) END AS creator_appended,
       CASE WHEN len(creator) > 0 THEN creator ELSE contributor END AS creator_if_absent
FROM mapped_records
