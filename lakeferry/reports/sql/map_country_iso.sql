SELECT
    hotel_id, hotels.country_code, iso_code, country_name,
    CASE
        WHEN hotels.country_code IS NULL THEN 'null_code'
        WHEN countries.country_code IS NULL THEN 'unknown_code'
        WHEN iso_code IS NULL THEN 'no_iso'
        ELSE 'mapped'
    END AS mapping
FROM hotels LEFT JOIN countries ON countries.country_code = hotels.country_code
WHERE city IS NOT NULL AND star_rating <> 0
