-- uses: area_captures
WITH listings AS (SELECT area_id, capture_id, is_latest, json_extract(answer, '$.elements[*]') AS entries FROM area_captures),
entries AS (
    SELECT area_id, capture_id, is_latest, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS pos
    FROM listings
)
SELECT capture_id, is_latest, area_id, pos::INTEGER AS el_pos,
       entry ->> 'type' AS el_type,
       TRY_CAST(entry ->> 'id' AS BIGINT) AS el_id,
       TRY_CAST(coalesce(entry ->> 'lat', entry ->> '$.center.lat') AS DOUBLE) AS latitude,
       TRY_CAST(coalesce(entry ->> 'lon', entry ->> '$.center.lon') AS DOUBLE) AS longitude,
       coalesce(TRY_CAST(json_extract(entry, 'tags') AS MAP(VARCHAR, VARCHAR)), MAP {}) AS tags
FROM entries
