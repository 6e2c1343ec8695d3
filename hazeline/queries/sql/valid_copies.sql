-- Every valid raw row in the staged columns; the copy to keep has the lowest place.
SELECT location_id, sensors_id, location, datetime AS measurement_datetime,
    lat AS latitude, lon AS longitude, parameter, units, value,
    value * CASE WHEN units = 'ppm' THEN coalesce(
        MAP {'co': 1145, 'no': 1230, 'no2': 1880, 'nox': 1880, 'o3': 1960, 'so2': 2620}[parameter], 1)
        ELSE 1 END AS value_normalized,
    datetime::DATE AS measurement_date,
    hour(datetime) AS measurement_hour,
    dayofweek(datetime) + 1 AS day_of_week,
    * EXCLUDE (location_id, sensors_id, location, datetime, lat, lon, parameter, units, value),
    rank() OVER (
        PARTITION BY location_id, parameter, datetime
        ORDER BY ingested_at DESC, sensors_id, value, units, lat, lon, location) AS place
FROM raw_measurements
WHERE datetime IS NOT NULL AND value >= 0 AND value < 10000
