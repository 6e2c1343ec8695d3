-- The shared hours of each device and monitor that stand together and share at least 24.
WITH fine AS (FROM {{hourly_means}} WHERE parameter = 'pm25'),
fixed AS (FROM raw_locations WHERE is_mobile IS NOT TRUE)
SELECT a_id AS device_id, b_id AS monitor_id, d.hour_start, d.level AS device_value,
    m.level AS monitor_value
FROM {{station_distances}}
JOIN fine d ON d.location_id = a_id
JOIN fine m ON m.location_id = b_id AND m.hour_start = d.hour_start
WHERE km <= 1 AND a_id IN (SELECT location_id FROM fixed WHERE NOT is_monitor)
    AND b_id IN (SELECT location_id FROM fixed WHERE is_monitor)
QUALIFY count(*) OVER (PARTITION BY a_id, b_id) >= 24
