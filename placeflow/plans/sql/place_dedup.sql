-- uses: cleaned_listings
SELECT place_id, shop_name, address, city, state_code, website, row_pos
FROM cleaned_listings
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY row_pos) = 1
