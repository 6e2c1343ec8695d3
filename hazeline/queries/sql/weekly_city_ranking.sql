WITH weeks AS (
    SELECT city, date_trunc('week', measurement_date)::DATE AS week_start,
        round(avg(city_avg_value)::DECIMAL(28, 6), 2)::DOUBLE AS mean_value, count(*) AS days_observed
    FROM {{build_city_daily_aqi}}
    WHERE parameter = 'pm25'
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY mean_value DESC) AS city_rank FROM weeks
)
SELECT r.*, p.city_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.city = r.city AND p.week_start = r.week_start - 7
