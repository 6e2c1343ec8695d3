SELECT city, parameter, aqi_category, count(*) AS city_days,
    round((100 * count(*) / sum(count(*)) OVER (PARTITION BY city, parameter))::DECIMAL(28, 6), 2)
        ::DOUBLE AS share_pct
FROM {{build_city_daily_aqi}}
WHERE aqi_category IS NOT NULL
GROUP BY city, parameter, aqi_category
