-- uses: place_dedup
WITH requests AS (
    SELECT place_id, platform, 'https://search.example/html/?q='
           || replace(url_encode(concat_ws(' ', shop_name, address, city, platform)), '%20', '+') AS search_url
    FROM (SELECT *, unnest((SELECT list(platform) FROM platform_rules)) AS platform FROM place_dedup)
),
answers AS (FROM search_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT place_id, platform, search_url, capture_id, http_status,
       CASE WHEN capture_id IS NULL THEN 'uncaptured'
            WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'error'
            WHEN http_status = 200 THEN 'ok'
            ELSE 'bad_status' END AS outcome
FROM requests LEFT JOIN answers ON url = search_url
