WITH staged AS {{build_staging}}, facts AS {{facts_of_staged}}, dim AS {{build_station_dim}},
counts (asset, column_name, check_name, violations) AS (
    SELECT 'locations', 'location_id', 'not_null', count(*) - count(location_id) FROM raw_locations
    UNION ALL SELECT 'locations', 'name', 'not_null', count(*) - count(name) FROM raw_locations
    UNION ALL SELECT 'locations', 'location_id', 'unique',
        count(location_id) - count(DISTINCT location_id) FROM raw_locations
    UNION ALL SELECT 'measurements', 'location_id', 'not_null',
        count(*) - count(location_id) FROM raw_measurements
    UNION ALL SELECT 'measurements', 'parameter', 'not_null',
        count(*) - count(parameter) FROM raw_measurements
    UNION ALL SELECT 'measurements', 'value', 'not_null',
        count(*) - count(value) FROM raw_measurements
    UNION ALL SELECT 'staging', 'location_id', 'not_null', count(*) - count(location_id) FROM staged
    UNION ALL SELECT 'staging', 'parameter', 'not_null', count(*) - count(parameter) FROM staged
    UNION ALL SELECT 'staging', 'value_normalized', 'not_null',
        count(*) - count(value_normalized) FROM staged
    UNION ALL SELECT 'staging', 'measurement_datetime', 'not_null',
        count(*) - count(measurement_datetime) FROM staged
    UNION ALL SELECT 'staging', 'value_normalized', 'non_negative',
        count(*) FILTER (value_normalized < 0) FROM staged
    UNION ALL SELECT 'city_daily', 'city', 'not_null', count(*) - count(city) FROM facts
    UNION ALL SELECT 'city_daily', 'measurement_date', 'not_null',
        count(*) - count(measurement_date) FROM facts
    UNION ALL SELECT 'city_daily', 'station_count', 'positive',
        count(*) FILTER (station_count <= 0) FROM facts
    UNION ALL SELECT 'station_dim', 'location_id', 'not_null', count(*) - count(location_id) FROM dim
    UNION ALL SELECT 'station_dim', 'location_id', 'unique',
        count(location_id) - count(DISTINCT location_id) FROM dim
    UNION ALL SELECT 'station_dim', 'reliability_tier', 'accepted_values',
        count(*) FILTER (reliability_tier NOT IN ('High', 'Medium', 'Low')) FROM dim
)
SELECT *, violations = 0 AS passed FROM counts
