-- uses: school_directory, school_missing_report
SELECT 'saved' AS stage, 'Schools' AS table_name, count(*) AS row_count,
       ['School', 'City', 'Category', 'Website', 'Description', 'Verification Status', 'Address', 'Phone'] AS headers
FROM school_directory
UNION ALL
SELECT 'saved', 'Missing Data Report', count(*), ['Location', 'School Name', 'Missing Field(s)', 'Reason']
FROM school_missing_report
UNION ALL
SELECT 'loaded', 'Schools', count(*), [] FROM curated_schools
UNION ALL
SELECT 'loaded', 'Missing Data Report', count(*), [] FROM curated_report
