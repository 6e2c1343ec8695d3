SELECT city, parameter, min(measurement_date) AS start_date, max(measurement_date) AS end_date,
    count(*) AS episode_days, max(city_avg_value) AS peak_value,
    first(measurement_date ORDER BY city_avg_value DESC, measurement_date) AS peak_date
FROM (
    SELECT *, measurement_date
        - (row_number() OVER (PARTITION BY city, parameter ORDER BY measurement_date))::INT AS island
    FROM {{build_city_daily_aqi}}
    WHERE exceeds_who_guideline
)
GROUP BY city, parameter, island
