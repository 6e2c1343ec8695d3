WITH nearest AS (
    SELECT a_id AS location_id, b_id AS nearest_location_id, locality AS suggested_city,
        km AS distance_km
    FROM {{station_distances}} JOIN raw_locations ON location_id = b_id
    WHERE locality <> '' AND km <= 25
    QUALIFY row_number() OVER (PARTITION BY a_id ORDER BY round(km, 6), b_id) = 1
)
SELECT location_id, nearest_location_id, suggested_city, distance_km
FROM raw_locations LEFT JOIN nearest USING (location_id)
WHERE coalesce(locality, '') = ''
