-- uses: directory_rivals
WITH firsts AS (
    FROM directory_rivals QUALIFY row_number() OVER (PARTITION BY school, city, origin ORDER BY list_pos, el_pos) = 1
),
fields AS (
    SELECT school, city, origin, unnest(['website', 'phone', 'address']) AS field_name,
           unnest([website, phone, address]) AS text
    FROM firsts
)
SELECT school, city, field_name, kept.text AS curated_value, mapped.text AS map_value,
       if(kept.text = '', 'fillable', 'differs') AS finding
FROM fields AS kept JOIN fields AS mapped USING (school, city, field_name)
WHERE kept.origin = 'curated' AND mapped.origin = 'map' AND mapped.text != '' AND mapped.text != kept.text
