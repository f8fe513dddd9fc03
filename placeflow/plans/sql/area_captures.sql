WITH captures AS (
    SELECT DISTINCT capture_id, fetched_at,
           TRY_CAST(regexp_extract(request_body, 'area\(([0-9]{1,18})\)', 1) AS BIGINT) AS area_id,
           CASE WHEN fetch_error IS NULL AND http_status < 400 AND json_valid(body) THEN body END AS answer
    FROM map_responses
    WHERE http_method = 'POST'
)
SELECT *, coalesce(json_type(answer) = 'OBJECT', false) AS usable,
       row_number() OVER (PARTITION BY area_id ORDER BY fetched_at DESC, capture_id DESC) = 1 AS is_latest
FROM captures
WHERE area_id IS NOT NULL
