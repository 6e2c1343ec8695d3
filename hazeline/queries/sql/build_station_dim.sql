WITH activity AS (
    SELECT location_id,
        min(measurement_date) AS first_reading_date,
        max(measurement_date) AS last_reading_date,
        count(DISTINCT measurement_date) AS active_days,
        count(DISTINCT parameter) AS parameters_observed,
        count(*) AS total_readings,
        last_reading_date - first_reading_date + 1 AS date_range_days
    FROM {{build_staging}}
    GROUP BY location_id
)
SELECT location_id, name AS station_name, locality AS city, latitude, longitude, parameters,
    sensor_count, activity.* EXCLUDE (location_id),
    round((100 * active_days / date_range_days)::DECIMAL(28, 6), 1)::DOUBLE AS uptime_pct,
    CASE WHEN 10 * active_days >= 9 * date_range_days THEN 'High'
         WHEN 10 * active_days >= 7 * date_range_days THEN 'Medium'
         ELSE 'Low' END AS reliability_tier
FROM activity LEFT JOIN raw_locations USING (location_id)
