WITH both_sources AS (
    SELECT *, 'batch' AS source FROM raw_measurements
    UNION ALL
    SELECT r.location_id, sensors_id, NULL, datetime_utc, latitude, longitude, parameter, units,
        value, consumed_at, 'stream'
    FROM raw_measurements_stream r JOIN sensors USING (sensors_id)
    WHERE r.location_id IS NOT NULL AND parameter IS NOT NULL
), raw_measurements AS (FROM both_sources)
SELECT * EXCLUDE (ingested_at, place)
FROM {{valid_copies}}
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter, measurement_datetime ORDER BY place, source) = 1
