-- Each city's position and period mean for each parameter.
SELECT parameter, city, avg(city_latitude) AS latitude, avg(city_longitude) AS longitude,
    round(avg(city_avg_value)::DECIMAL(28, 6), 2)::DOUBLE AS mean_value, count(*) AS days_observed
FROM {{build_city_daily_aqi}}
GROUP BY ALL
