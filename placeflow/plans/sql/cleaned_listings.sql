WITH stripped AS (
    SELECT row_pos, exported_at,
           regexp_replace(COLUMNS(['place_id', 'shop_name', 'address', 'city', 'state_code', 'website']),
                          '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
    FROM place_rows
)
FROM (SELECT coalesce(nullif(COLUMNS(* EXCLUDE (row_pos, exported_at)), 'nan'), ''), row_pos, exported_at FROM stripped)
WHERE place_id != '' AND shop_name != ''
