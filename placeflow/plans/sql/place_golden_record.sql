-- uses: cleaned_listings
SELECT place_id,
       last(shop_name ORDER BY exported_at, row_pos) AS shop_name,
       last(address ORDER BY address != '', exported_at, row_pos) AS address,
       last(city ORDER BY city != '', exported_at, row_pos) AS city,
       last(state_code ORDER BY state_code != '', exported_at, row_pos) AS state_code,
       last(website ORDER BY website != '', exported_at, row_pos) AS website,
       count(*) AS copies, max(exported_at) AS last_exported_at
FROM cleaned_listings
GROUP BY place_id
