WITH hours AS {{hourly_means}},
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
        lead(level) OVER series AS next_level
    FROM hours
    WINDOW series AS (PARTITION BY location_id, parameter ORDER BY hour_start)
    QUALIFY span BETWEEN 2 AND 4
)
SELECT location_id, parameter, hour_start, level AS hourly_value, false AS filled FROM hours
UNION ALL
SELECT location_id, parameter, hour_start + to_hours(k), level + (next_level - level) * k / span, true
FROM (SELECT *, unnest(range(1, span)) AS k FROM gaps)
