-- uses: area_captures, captured_elements
WITH steps AS (
    SELECT area_id, capture_id, fetched_at,
           lag(capture_id) OVER (PARTITION BY area_id ORDER BY fetched_at, capture_id) AS earlier_id
    FROM area_captures
    WHERE usable AND json_type(answer, '$.elements') = 'ARRAY'
    QUALIFY earlier_id IS NOT NULL
),
elements AS (
    SELECT capture_id AS listed_in, el_type, el_id, list_sort(map_entries(tags)) AS tags
    FROM captured_elements
    WHERE el_type IS NOT NULL AND el_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY capture_id, el_type, el_id ORDER BY el_pos) = 1
),
earlier AS (SELECT capture_id, el_type, el_id, tags AS old_tags FROM steps JOIN elements ON listed_in = earlier_id),
later AS (SELECT capture_id, el_type, el_id, tags AS new_tags FROM steps JOIN elements ON listed_in = capture_id)
SELECT capture_id, el_type, el_id, area_id, fetched_at,
       CASE WHEN old_tags IS NULL THEN 'added' WHEN new_tags IS NULL THEN 'removed' ELSE 'retagged' END AS change_kind,
       CASE WHEN change_kind = 'retagged' THEN list_sort(list_distinct(
           [tag.key FOR tag IN old_tags || new_tags IF NOT (list_contains(old_tags, tag) AND list_contains(new_tags, tag))]
       )) ELSE [] END AS changed_keys
FROM earlier FULL JOIN later USING (capture_id, el_type, el_id) JOIN steps USING (capture_id)
WHERE old_tags IS DISTINCT FROM new_tags
