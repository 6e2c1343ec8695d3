WITH lists AS (
    SELECT location_id, json_extract(if(json_valid(parameters), parameters, '[]'), '$[*]') AS names
    FROM raw_locations
), declared AS (
    SELECT location_id, name ->> '$' AS parameter, count(*) AS times_declared
    FROM (SELECT location_id, unnest(names) AS name
          FROM lists
          WHERE len([n FOR n IN names IF json_type(n) = 'VARCHAR']) = len(names))
    GROUP BY ALL
), delivered AS (
    SELECT location_id, parameter, count(*) AS staged, max(measurement_datetime) AS last_reading_at
    FROM {{build_staging}}
    WHERE parameter IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, parameter,
    CASE WHEN location_id NOT IN (SELECT location_id FROM raw_locations) THEN 'unlisted_station'
         WHEN times_declared IS NULL THEN 'undeclared'
         WHEN staged IS NULL THEN 'silent'
         ELSE 'ok' END AS status,
    coalesce(times_declared, 0) AS declared_sensors, coalesce(staged, 0) AS readings, last_reading_at
FROM declared FULL JOIN delivered USING (location_id, parameter)
