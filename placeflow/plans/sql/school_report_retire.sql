-- uses: school_candidates
WITH entries AS (SELECT row_pos, coalesce(COLUMNS(* EXCLUDE (row_pos)), '') FROM curated_report),
listed AS (
    SELECT location_name, school AS school_name, website, phone, address
    FROM school_candidates
    QUALIFY row_number() OVER (PARTITION BY location_name, school ORDER BY el_pos) = 1
)
SELECT row_pos, location_name, school_name, missing_fields,
       CASE WHEN school_name = 'N/A' AND missing_fields = 'All'
                THEN if(location_name IN (SELECT location_name FROM school_candidates), 'resolved', 'open')
            WHEN website IS NULL
                OR NOT regexp_full_match(missing_fields || ', ', '((Website|Phone|Address), )+') THEN 'unknown'
            WHEN (contains(missing_fields, 'Website') AND website = '')
                OR (contains(missing_fields, 'Phone') AND phone = '')
                OR (contains(missing_fields, 'Address') AND address = '') THEN 'open'
            ELSE 'resolved' END AS verdict
FROM entries LEFT JOIN listed USING (location_name, school_name)
