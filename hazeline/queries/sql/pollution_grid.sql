SELECT cell_lat, cell_lon, measurement_date, avg(mean) AS mean_value, max(high) AS max_value,
    count(*) AS stations, sum(n)::BIGINT AS readings
FROM (
    SELECT floor(latitude / 0.125) * 0.125 AS cell_lat, floor(longitude / 0.125) * 0.125 AS cell_lon,
        measurement_date, location_id, avg(value_normalized) AS mean, max(value_normalized) AS high,
        count(*) AS n
    FROM {{build_staging}}
    WHERE parameter = 'pm25' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
GROUP BY ALL
