SELECT *
FROM {{build_city_daily_aqi}}
WHERE parameter = 'pm25' AND measurement_date BETWEEN '2025-03-01' AND '2025-03-14'
