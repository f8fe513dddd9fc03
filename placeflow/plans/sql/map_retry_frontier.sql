-- uses: geocoded_locations, area_captures
WITH needed AS (
    SELECT 'geocode' AS kind, 'https://geocoder.example/search.php?q=' || location_name || '&format=jsonv2' AS request,
           1::BIGINT AS location_count
    FROM geocoded_locations
    UNION ALL
    SELECT 'area', area_id::VARCHAR, count(*) FROM geocoded_locations GROUP BY area_id
),
readings AS (
    SELECT capture_id, 'geocode' AS kind, url AS request, NULL::BIGINT AS area_id,
           json_type(CASE WHEN json_valid(body) THEN body END) AS shape
    FROM map_responses
    WHERE http_method = 'GET'
    UNION
    SELECT capture_id, 'area', area_id::VARCHAR, area_id, json_type(answer, '$.elements') FROM area_captures
),
attempts AS (
    SELECT *,
           CASE WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'error'
                WHEN http_status >= 400 THEN 'bad_status'
                WHEN shape IS DISTINCT FROM 'ARRAY' THEN 'bad_body' END AS failure,
           row_number() OVER (PARTITION BY kind, request ORDER BY fetched_at DESC, capture_id DESC) - 1 AS age
    FROM readings JOIN (SELECT DISTINCT * FROM map_responses) USING (capture_id)
)
SELECT capture_id, kind, url, request_body, area_id, fetched_at, failure,
       coalesce(min(age) FILTER (failure IS NULL) OVER history, count(*) OVER history) AS failed_attempts,
       location_count
FROM attempts JOIN needed USING (kind, request)
WINDOW history AS (PARTITION BY kind, request)
QUALIFY age = 0 AND failure IS NOT NULL
