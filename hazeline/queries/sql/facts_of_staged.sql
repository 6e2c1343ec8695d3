-- The city facts of a relation named staged, which the enclosing statement defines.
WITH sites AS (
    SELECT location_id, measurement_date, parameter, latitude, longitude,
        avg(value_normalized) AS mean, min(value_normalized) AS low, max(value_normalized) AS high,
        count(*) AS readings, count(DISTINCT measurement_hour) AS hours
    FROM staged
    GROUP BY ALL
), figures AS (
    SELECT locality AS city, measurement_date, parameter,
        round(avg(mean)::DECIMAL(28, 6), 2)::DOUBLE AS city_avg_value,
        round(max(high)::DECIMAL(28, 6), 2)::DOUBLE AS city_max_value,
        round(min(low)::DECIMAL(28, 6), 2)::DOUBLE AS city_min_value,
        count(DISTINCT location_id) AS station_count,
        sum(readings)::BIGINT AS total_readings,
        round((avg(hours) * 100 / 24)::DECIMAL(28, 6), 1)::DOUBLE AS avg_coverage_pct,
        avg(sites.latitude) AS city_latitude,
        avg(sites.longitude) AS city_longitude
    FROM sites JOIN raw_locations USING (location_id)
    WHERE locality IS NOT NULL
    GROUP BY ALL
)
SELECT figures.*, categories[1 + len([b FOR b IN bounds IF city_avg_value > b])] AS aqi_category,
    coalesce(city_avg_value > guideline, false) AS exceeds_who_guideline
FROM figures LEFT JOIN {{pollutant_rules}} USING (parameter)
