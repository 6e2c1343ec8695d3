SELECT msg_partition, msg_offset, location_id, sensors_id, locality AS city, parameter, units,
    measurement_datetime, s.latitude, s.longitude, value, value_normalized, produced_at
FROM {{streamed_copies}} s LEFT JOIN raw_locations USING (location_id)
