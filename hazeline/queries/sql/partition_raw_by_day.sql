SELECT datetime::DATE AS reading_date, parameter, count(*) AS row_count,
    count(DISTINCT location_id) AS stations, min(datetime) AS first_at, max(datetime) AS last_at
FROM raw_measurements
GROUP BY ALL
