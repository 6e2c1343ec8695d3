SELECT location_id, parameter, city, sensors_id, measurement_datetime, value_normalized
FROM {{stream_clean_readings}}
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter
    ORDER BY measurement_datetime DESC, produced_at DESC NULLS LAST, msg_partition DESC,
        msg_offset DESC) = 1
