WITH names AS (SELECT location_name, min(loc_pos) AS loc_pos FROM locations GROUP BY ALL),
answers AS (
    SELECT url, capture_id,
           CASE WHEN fetch_error IS NULL AND http_status < 400 AND json_valid(body) THEN body END AS answer
    FROM map_responses
    WHERE http_method = 'GET'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT location_name, loc_pos, capture_id,
       coalesce(json_type(answer) = 'ARRAY', false) AS usable,
       TRY_CAST(regexp_extract(answer ->> '$[0].osm_id', '^[0-9]{1,18}$') AS BIGINT) + 3600000000 AS area_id
FROM names
LEFT JOIN answers ON url = 'https://geocoder.example/search.php?q=' || location_name || '&format=jsonv2'
