WITH RECURSIVE links AS MATERIALIZED (FROM {{station_distances}} WHERE km <= 5),
reached (location_id, other_id) AS (
    SELECT location_id, location_id FROM raw_locations
    UNION
    SELECT location_id, b_id FROM reached JOIN links ON a_id = other_id
)
SELECT reached.location_id, min(other_id) AS area_id, count(*) AS area_stations,
    count(DISTINCT locality) AS area_localities
FROM reached JOIN raw_locations other ON other.location_id = other_id
GROUP BY ALL
