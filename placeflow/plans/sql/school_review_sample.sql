-- uses: school_directory_complete
SELECT school, city, origin, category, verification_status,
       count(*) OVER stratum AS stratum_size,
       row_number() OVER (stratum ORDER BY sha256(school || '|' || city), school) AS draw_pos
FROM school_directory_complete
WINDOW stratum AS (PARTITION BY origin, category, verification_status)
QUALIFY draw_pos <= ceil(stratum_size / 20)
