SELECT location_id, parameter, min(measurement_datetime) AS start_at,
    max(measurement_datetime) AS end_at, count(*) AS readings, value AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, parameter ORDER BY measurement_datetime)
        - row_number() OVER (PARTITION BY location_id, parameter, value ORDER BY measurement_datetime)
        AS island
    FROM {{build_staging}}
    WHERE parameter IS NOT NULL
)
GROUP BY location_id, parameter, value, island
HAVING readings >= 6
