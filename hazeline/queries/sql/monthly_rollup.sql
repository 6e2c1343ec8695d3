SELECT parameter, ['city_month', 'city', 'month', 'all'][grouping(city, month_start) + 1] AS grain,
    city, month_start, count(*) AS city_days, count(DISTINCT city) AS cities,
    avg(city_avg_value) AS mean_value, max(city_max_value) AS peak_value,
    count(*) FILTER (exceeds_who_guideline) AS exceeding_days
FROM (SELECT *, date_trunc('month', measurement_date)::DATE AS month_start FROM {{build_city_daily_aqi}})
WHERE parameter IS NOT NULL
GROUP BY parameter, CUBE (city, month_start)
