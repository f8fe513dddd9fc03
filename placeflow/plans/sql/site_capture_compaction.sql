SELECT url, capture_id, fetched_at, http_status, fetch_error, body,
       coalesce(http_status = 200 AND fetch_error IS NULL, false) AS is_good,
       count(DISTINCT capture_id) OVER page AS capture_count,
       max(fetched_at) FILTER (is_good) OVER page AS last_good_at
FROM site_pages
WINDOW page AS (PARTITION BY url)
QUALIFY row_number() OVER (page ORDER BY fetched_at DESC, capture_id DESC) = 1
