WITH earlier AS (
    SELECT location_id, name, locality, latitude, longitude, sensor_count FROM raw_locations
), later AS (
    SELECT location_id, name, locality, latitude, longitude, sensor_count FROM {{current_stations}}
)
SELECT location_id, DATE '2025-03-15' AS valid_from, NULL::DATE AS valid_to,
    'unchanged' AS change_kind, * EXCLUDE (location_id)
FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT location_id, DATE '2025-03-15', DATE '2025-03-17',
    if(location_id IN (SELECT location_id FROM later), 'superseded', 'removed'), * EXCLUDE (location_id)
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT location_id, DATE '2025-03-17', NULL,
    if(location_id IN (SELECT location_id FROM earlier), 'changed', 'added'), * EXCLUDE (location_id)
FROM (FROM later EXCEPT FROM earlier)
