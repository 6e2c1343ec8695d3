SELECT parameter, units,
    CASE WHEN units = 'ppm' AND parameter IN ('co', 'no', 'no2', 'nox', 'o3', 'so2') THEN 'converted'
         WHEN units = chr(181) || 'g/m³' THEN 'native'
         ELSE 'unconverted' END AS handling,
    count(*) AS readings, count(DISTINCT location_id) AS stations,
    avg(value) AS mean_value, avg(value_normalized) AS mean_normalized
FROM {{build_staging}}
GROUP BY parameter, units
