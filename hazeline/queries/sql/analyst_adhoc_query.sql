-- The answer to the question that is asked when none is given.
WITH dim AS {{build_station_dim}}
SELECT city, count(*) AS pm25_days, count(*) FILTER (exceeds_who_guideline) AS exceeding_days,
    max(city_avg_value) AS worst_day_value,
    (SELECT count(*) FROM dim WHERE dim.city = f.city) AS stations,
    (SELECT count(*) FROM dim WHERE dim.city = f.city AND reliability_tier = 'High')
        AS reliable_stations
FROM {{build_city_daily_aqi}} f
WHERE parameter = 'pm25'
GROUP BY city
ORDER BY exceeding_days DESC, city
