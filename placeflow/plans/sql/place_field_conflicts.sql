-- uses: cleaned_listings
SELECT place_id, field_name, arg_min(text, row_pos) AS kept_value,
       list(DISTINCT text ORDER BY text) FILTER (text != '') AS field_values, count(*) AS copies
FROM cleaned_listings UNPIVOT (text FOR field_name IN (shop_name, address, city, state_code, website))
GROUP BY place_id, field_name
HAVING len(field_values) > 1
