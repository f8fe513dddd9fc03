-- uses: school_candidates
WITH entries AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (row_pos)), ''), row_pos FROM curated_report
    UNION ALL BY NAME
    SELECT location_name, school AS school_name,
           concat_ws(', ', if(website = '', 'Website', NULL), if(phone = '', 'Phone', NULL),
                     if(address = '', 'Address', NULL)) AS missing_fields,
           'Data not provided by OpenStreetMap' AS reason
    FROM school_candidates
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY el_pos) <= 10 AND missing_fields != ''
    UNION ALL BY NAME
    SELECT location_name, 'N/A' AS school_name, 'All' AS missing_fields,
           'No schools found for location or location not resolved.' AS reason
    FROM locations ANTI JOIN school_candidates USING (location_name)
)
SELECT location_name, school_name, missing_fields, first(reason ORDER BY row_pos NULLS LAST) AS reason
FROM entries
GROUP BY ALL
