-- uses: school_candidates
SELECT coalesce(COLUMNS(* EXCLUDE (row_pos)), ''), 'curated' AS origin, row_pos AS list_pos, true AS in_quota
FROM curated_schools
UNION ALL BY NAME
SELECT school, city, category, website, description, verification_status, address, phone,
       'map' AS origin, loc_pos AS list_pos, el_pos,
       row_number() OVER (PARTITION BY location_name ORDER BY el_pos) <= 10 AS in_quota
FROM school_candidates
