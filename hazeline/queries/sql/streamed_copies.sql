-- The topic's valid readings in the staged columns, with their place in the topic.
WITH raw_measurements AS (
    SELECT m.location_id, sensors_id, NULL::VARCHAR AS location, datetime_utc AS datetime,
        latitude AS lat, longitude AS lon, parameter, units, value, produced_at AS ingested_at,
        produced_at, msg_partition, msg_offset
    FROM {{accepted_messages}} m JOIN sensors USING (sensors_id)
    WHERE m.location_id IS NOT NULL AND parameter IS NOT NULL
)
SELECT * EXCLUDE (ingested_at, place) FROM {{valid_copies}}
