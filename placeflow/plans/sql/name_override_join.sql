-- uses: place_dedup
SELECT place_id, shop_name, rule_pos,
       coalesce([
           {name: coalesce(item.name, ''), description: coalesce(item.description, ''), price: coalesce(item.price, '')}
           FOR item IN menu IF item IS NOT NULL
       ], []) AS menu,
       coalesce(ubereats, '') AS ubereats_link, coalesce(doordash, '') AS doordash_link,
       coalesce(grubhub, '') AS grubhub_link
FROM place_dedup JOIN name_overrides ON contains(lower(shop_name), needle)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY rule_pos) = 1
