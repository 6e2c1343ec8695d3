SELECT parameter, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
    count(DISTINCT city) AS cities, count(*) AS city_days
FROM {{build_city_daily_aqi}}
GROUP BY parameter
