SELECT (SELECT count(*) FROM {{build_station_dim}}) AS stations, count(DISTINCT city) AS cities,
    round((100 * avg(exceeds_who_guideline::INT))::DECIMAL(28, 6), 2)::DOUBLE AS exceedance_pct
FROM {{build_city_daily_aqi}}
WHERE parameter = 'pm25'
