SELECT location_id, parameter, measurement_datetime, count(*) AS copies,
    count(DISTINCT sensors_id) AS sensor_count, min(value_normalized) AS min_value,
    max(value_normalized) AS max_value, arg_min(value_normalized, place) AS kept_value
FROM {{valid_copies}}
GROUP BY ALL
HAVING max_value - min_value > 0.000001
