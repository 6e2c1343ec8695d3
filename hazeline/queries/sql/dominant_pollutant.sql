WITH rules (parameter, guideline, priority) AS (
    VALUES ('pm25', 15, 1), ('pm10', 45, 2), ('no2', 25, 3), ('o3', 100, 4)
)
SELECT city, measurement_date, parameter AS dominant_parameter,
    city_avg_value / guideline AS guideline_ratio, count(*) OVER city_day AS pollutants_measured,
    count(*) FILTER (exceeds_who_guideline) OVER city_day AS pollutants_exceeding
FROM {{build_city_daily_aqi}} JOIN rules USING (parameter)
WINDOW city_day AS (PARTITION BY city, measurement_date)
QUALIFY row_number() OVER (city_day ORDER BY round(city_avg_value / guideline, 6) DESC, priority) = 1
