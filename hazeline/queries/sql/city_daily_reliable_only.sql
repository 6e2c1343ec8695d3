WITH everyone AS {{build_city_daily_aqi}},
staged AS (
    FROM {{build_staging}}
    WHERE location_id IN (SELECT location_id FROM {{build_station_dim}} WHERE reliability_tier = 'High')
        AND location_id IN (SELECT location_id FROM raw_locations WHERE is_monitor)
)
SELECT city, measurement_date, parameter, e.city_avg_value AS all_value,
    e.exceeds_who_guideline AS all_exceeds, t.city_avg_value AS trusted_value,
    t.exceeds_who_guideline AS trusted_exceeds, coalesce(t.station_count, 0) AS trusted_stations
FROM everyone e LEFT JOIN {{facts_of_staged}} t USING (city, measurement_date, parameter)
WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3')
