-- uses: geocoded_locations, captured_elements
SELECT location_name, el_pos, loc_pos,
       tags['name'] AS school,
       CASE WHEN map_contains(tags, 'addr:city') THEN coalesce(tags['addr:city'], '') ELSE location_name END AS city,
       CASE WHEN lower(school) LIKE '%private%' THEN 'Private Schools'
            WHEN lower(school) LIKE '%public%' OR lower(school) LIKE '%high school%' THEN 'Public Schools'
            ELSE 'Schools' END AS category,
       coalesce(tags['website'], '') AS website,
       coalesce(nullif(tags['description'], ''), 'School in ' || city) AS description,
       CASE WHEN website != '' AND phone != '' THEN 'Verified' ELSE 'Unverified' END AS verification_status,
       concat_ws(', ', nullif(tags['addr:housenumber'], ''), nullif(tags['addr:street'], ''), nullif(city, ''),
                 nullif(tags['addr:postcode'], '')) AS address,
       phone, latitude, longitude
FROM geocoded_locations
JOIN (
    SELECT *, coalesce(tags[CASE WHEN map_contains(tags, 'phone') THEN 'phone' ELSE 'contact:phone' END], '') AS phone
    FROM captured_elements
) USING (area_id)
WHERE is_latest AND el_type IN ('node', 'way', 'relation') AND tags['amenity'] = 'school' AND tags['name'] != ''
