WITH distances AS (
    SELECT location_id, is_mobile,
        CASE WHEN s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
            AND l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
        THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(l.latitude - s.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(l.latitude))
            * sin(radians(l.longitude - s.longitude) / 2) ^ 2))) END AS km
    FROM {{build_staging}} s JOIN raw_locations l USING (location_id)
)
SELECT location_id,
    CASE
        WHEN is_mobile THEN 'mobile'
        WHEN count(km) = 0 THEN 'unverifiable'
        WHEN max(km) <= 0.25 THEN 'in_place'
        WHEN min(km) > 0.25 THEN 'misplaced'
        ELSE 'wanders'
    END AS status,
    count(km) AS readings_compared,
    count(*) FILTER (km > 0.25) AS readings_elsewhere,
    max(km) AS farthest_km
FROM distances
GROUP BY location_id, is_mobile
