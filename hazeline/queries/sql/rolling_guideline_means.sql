WITH hours AS {{hourly_means}},
rules (parameter, guideline, period, needed) AS (
    VALUES ('pm25', 15, 24, 18), ('pm10', 45, 24, 18), ('no2', 25, 24, 18), ('o3', 100, 8, 6)
)
SELECT h.location_id, h.parameter, h.hour_start, h.level AS hourly_mean, count(*) AS hours_present,
    if(count(*) >= needed, avg(e.level), NULL) AS rolling_mean,
    round(rolling_mean, 6) > guideline AS exceeds
FROM (SELECT *, hour_start - to_hours(unnest(range(period))) AS earlier
      FROM hours JOIN rules USING (parameter)) h
JOIN hours e ON e.location_id = h.location_id AND e.parameter = h.parameter AND e.hour_start = earlier
GROUP BY h.location_id, h.parameter, h.hour_start, h.level, needed, guideline
