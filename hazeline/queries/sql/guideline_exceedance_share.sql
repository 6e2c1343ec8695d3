SELECT parameter, count(*) AS city_days, count(*) FILTER (exceeds_who_guideline) AS exceeding_days,
    round((100 * exceeding_days / city_days)::DECIMAL(28, 6), 2)::DOUBLE AS exceedance_pct
FROM {{build_city_daily_aqi}}
WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3')
GROUP BY parameter
