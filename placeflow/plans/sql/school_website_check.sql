-- uses: school_directory_complete, link_validation
SELECT school, city, verification_status, url,
       CASE WHEN is_valid THEN 'valid' WHEN NOT is_valid THEN 'invalid' ELSE 'unprobed' END AS link_state
FROM (SELECT *, if(website LIKE 'http%', website, 'http://' || website) AS url FROM school_directory_complete)
LEFT JOIN link_validation USING (url)
WHERE website != ''
