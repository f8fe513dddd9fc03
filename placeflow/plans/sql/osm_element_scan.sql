-- uses: captured_elements
SELECT area_id, el_pos, el_type, el_id, latitude, longitude, list_sort(map_entries(tags)) AS tags
FROM captured_elements
WHERE is_latest
