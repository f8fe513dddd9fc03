-- uses: directory_rivals
SELECT school, city, category, website, description, verification_status, address, phone, origin,
       count(*) OVER (PARTITION BY school, city) AS copies
FROM directory_rivals
QUALIFY row_number() OVER (PARTITION BY school, city ORDER BY origin, list_pos, el_pos) = 1
