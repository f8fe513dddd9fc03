WITH latest AS (
    SELECT url, http_method, if(fetch_error IS NULL, http_status, NULL) AS status
    FROM link_probes
    QUALIFY row_number() OVER (PARTITION BY url, http_method ORDER BY fetched_at DESC, capture_id DESC) = 1
)
SELECT url, max(status) FILTER (http_method = 'HEAD') AS head_status, max(status) FILTER (http_method = 'GET') AS get_status,
       coalesce(head_status = 200 OR (head_status != 200 AND get_status = 200), false) AS is_valid
FROM latest
GROUP BY url
