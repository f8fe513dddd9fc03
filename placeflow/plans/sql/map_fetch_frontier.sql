-- uses: empty_location_causes
SELECT 'geocode' AS kind, 'https://geocoder.example/search.php?q=' || location_name || '&format=jsonv2' AS url,
       '' AS request_body, 1::BIGINT AS location_count
FROM empty_location_causes
WHERE cause = 'geocode_uncaptured'
UNION ALL
SELECT 'area', 'https://areas.example/api/interpreter',
       '[out:json][timeout:25];area(' || area_id || ')->.town;nwr["amenity"="school"](area.town);out center;', count(*)
FROM empty_location_causes
WHERE cause = 'area_uncaptured'
GROUP BY area_id
