WITH probes AS (
    SELECT DISTINCT url, capture_id, fetched_at, coalesce(http_status = 200 AND fetch_error IS NULL, false) AS up
    FROM link_probes
    WHERE http_method != 'HEAD' OR http_status IS DISTINCT FROM 405
),
numbered AS (
    SELECT *, count(*) FILTER (up) OVER history AS spell, lead(fetched_at) OVER history AS next_at
    FROM probes
    WINDOW history AS (PARTITION BY url ORDER BY fetched_at, capture_id)
)
SELECT url, first(capture_id ORDER BY fetched_at, capture_id) AS first_capture_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_down_at, count(*) AS probe_count,
       if(count(next_at) = count(*), max(next_at), NULL) AS recovered_at
FROM numbered
WHERE NOT up
GROUP BY url, spell
