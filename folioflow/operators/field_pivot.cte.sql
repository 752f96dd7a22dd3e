-- One wide row per item from its attribute rows; the greatest value wins per field.
SELECT shard_id, item_id,
       coalesce(max(value) FILTER (WHERE field_id = 110), max(value) FILTER (WHERE field_id = 111),
                max(value) FILTER (WHERE field_id = 112), max(value) FILTER (WHERE field_id = 113)) AS title,
       CASE WHEN max(value) FILTER (WHERE field_id = 110) IS NOT NULL THEN 110
            WHEN max(value) FILTER (WHERE field_id = 111) IS NOT NULL THEN 111
            WHEN max(value) FILTER (WHERE field_id = 112) IS NOT NULL THEN 112
            WHEN max(value) FILTER (WHERE field_id = 113) IS NOT NULL THEN 113 END AS title_field_id,
       max(value) FILTER (WHERE field_id = 90) AS abstract,
       max(value) FILTER (WHERE field_id = 14) AS date,
       max(value) FILTER (WHERE field_id = 26) AS doi,
       max(value) FILTER (WHERE field_id = 11) AS isbn,
       max(value) FILTER (WHERE field_id = 22) AS extra
FROM item_fields
WHERE value IS NOT NULL AND field_id IN (110, 111, 112, 113, 90, 14, 26, 11, 22)
GROUP BY shard_id, item_id
