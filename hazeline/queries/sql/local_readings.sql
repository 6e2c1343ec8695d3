-- The staged readings with the date and hour of their station's wall clock.
SELECT * REPLACE (wall_clock::DATE AS measurement_date, hour(wall_clock) AS measurement_hour)
FROM (
    SELECT s.*, timezone(coalesce(z.name, 'UTC'), measurement_datetime) AS wall_clock
    FROM {{build_staging}} s
    LEFT JOIN raw_locations l USING (location_id)
    LEFT JOIN pg_timezone_names() z ON z.name = l.timezone
)
