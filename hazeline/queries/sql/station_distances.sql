-- The distance between any two stations with usable coordinates and less than a degree of latitude apart.
WITH located AS (
    FROM raw_locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.location_id AS a_id, b.location_id AS b_id,
    2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
