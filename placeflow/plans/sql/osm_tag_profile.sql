-- uses: captured_elements
WITH schools AS (SELECT area_id, tags FROM captured_elements WHERE is_latest AND tags['amenity'] = 'school'),
tags AS (SELECT area_id, unnest(map_keys(tags)) AS tag_key, nullif(unnest(map_values(tags)), '') AS tag_value FROM schools),
counted AS (SELECT *, count(tag_value) OVER (PARTITION BY tag_key, tag_value) AS uses FROM tags)
SELECT tag_key, count(*) AS element_count, count(DISTINCT area_id) AS area_count,
       count(*) - count(tag_value) AS empty_count, count(DISTINCT tag_value) AS distinct_values,
       first(tag_value ORDER BY uses DESC, tag_value) AS top_value,
       count(*) / (SELECT count(*) FROM schools) AS element_share
FROM counted
GROUP BY tag_key
