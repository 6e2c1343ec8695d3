SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS slope_per_day
FROM (
    SELECT city, parameter, count(*) AS days_observed, avg(city_avg_value) AS mean_value,
        regr_slope(city_avg_value, measurement_date - DATE '2025-01-01') AS slope
    FROM {{build_city_daily_aqi}}
    WHERE parameter IS NOT NULL
    GROUP BY ALL
)
WHERE days_observed >= 7
