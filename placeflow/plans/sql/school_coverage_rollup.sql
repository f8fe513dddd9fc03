-- uses: school_candidates
SELECT ['location_category', 'location', 'category', 'total'][grouping(s.location_name, s.category) + 1] AS grain,
       coalesce(s.location_name, '') AS location_name, coalesce(s.category, '') AS category,
       count(*) AS schools,
       count(*) FILTER (website != '') AS with_website,
       count(*) FILTER (phone != '') AS with_phone,
       count(*) FILTER (address != '') AS with_address,
       count(*) FILTER (verification_status = 'Verified') AS verified,
       verified / nullif(schools, 0) AS verified_share
FROM school_candidates AS s
GROUP BY CUBE (s.location_name, s.category)
