WITH sites AS (
    SELECT *, (round(latitude * 8) + unnest(range(-3, 4))) / 8 AS node_lat
    FROM raw_locations
    WHERE is_mobile IS NOT TRUE AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), nodes AS (
    SELECT location_id, node_lat, node_lon,
        2 * 6371 * asin(sqrt(least(1, sin(radians(node_lat - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(node_lat))
            * sin(radians(node_lon - longitude) / 2) ^ 2))) AS km
    FROM (SELECT *, unnest(range(-1440, 1440)) / 8 AS node_lon FROM sites WHERE abs(node_lat) < 90)
), days AS (
    SELECT location_id, measurement_date, avg(value_normalized) AS level
    FROM {{build_staging}}
    WHERE parameter = 'pm25'
    GROUP BY ALL
)
SELECT node_lat, node_lon, measurement_date,
    sum(level / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS estimate, count(*) AS stations
FROM nodes JOIN days USING (location_id)
WHERE km <= 25
GROUP BY ALL
