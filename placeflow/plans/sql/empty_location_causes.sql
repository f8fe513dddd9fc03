-- uses: geocoded_locations, area_captures, school_candidates
SELECT location_name, place.area_id,
       CASE WHEN place.capture_id IS NULL THEN 'geocode_uncaptured'
            WHEN NOT place.usable THEN 'geocode_failed'
            WHEN place.area_id IS NULL THEN 'not_resolved'
            WHEN area.capture_id IS NULL THEN 'area_uncaptured'
            WHEN NOT area.usable THEN 'area_failed'
            ELSE 'no_named_school' END AS cause
FROM geocoded_locations AS place
LEFT JOIN (FROM area_captures WHERE is_latest) AS area USING (area_id)
WHERE location_name NOT IN (SELECT location_name FROM school_candidates)
