WITH captures AS (
    SELECT DISTINCT capture_id, fetched_at, url, lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host,
           if(fetch_error IS NULL, http_status, NULL) AS status
    FROM site_pages
),
paced AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY host ORDER BY fetched_at, capture_id) AS pause
    FROM captures
)
SELECT host, count(*) AS capture_count, count(DISTINCT url) AS url_count, count(*) - count(status) AS error_count,
       count(*) FILTER (status = 200) AS ok_count, count(*) FILTER (status = 429) AS throttled_count,
       count(*) FILTER (pause < 1000000) AS hasty_count, (capture_count - ok_count) / capture_count AS failure_share
FROM paced
GROUP BY host
