WITH sites AS (FROM {{station_daily_stats}} JOIN {{pollutant_rules}} USING (parameter)),
levels AS (
    SELECT city, measurement_date, parameter, own.location_id, guideline,
        count(DISTINCT sites.location_id) AS station_count,
        avg(avg_value) FILTER (sites.location_id = own.location_id) AS station_value,
        avg(avg_value) AS city_avg_value,
        avg(avg_value) FILTER (sites.location_id <> own.location_id) AS value_without
    FROM (SELECT DISTINCT city, measurement_date, parameter, location_id FROM sites) own
    JOIN sites USING (city, measurement_date, parameter)
    GROUP BY ALL
), rounded AS (
    SELECT city, measurement_date, parameter, location_id, guideline, station_count,
        round(COLUMNS('value')::DECIMAL(28, 6), 2)::DOUBLE
    FROM levels
)
SELECT * EXCLUDE (guideline), city_avg_value > guideline AS exceeds_who_guideline
FROM rounded
WHERE (city_avg_value > guideline) <> (value_without > guideline)
