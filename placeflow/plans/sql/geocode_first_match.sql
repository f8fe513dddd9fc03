-- uses: geocoded_locations
SELECT location_name, loc_pos, capture_id, area_id FROM geocoded_locations
