-- The mean of each station and parameter per UTC clock hour.
SELECT location_id, parameter, date_trunc('hour', measurement_datetime) AS hour_start,
    avg(value_normalized) AS level, count(*) AS readings
FROM {{build_staging}}
WHERE parameter IS NOT NULL
GROUP BY ALL
