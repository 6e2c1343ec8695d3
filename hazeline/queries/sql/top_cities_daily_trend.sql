SELECT city, measurement_date, city_rank, city_avg_value
FROM {{build_city_daily_aqi}} JOIN {{worst_cities}} USING (city)
WHERE parameter = 'pm25'
ORDER BY city_rank, measurement_date
