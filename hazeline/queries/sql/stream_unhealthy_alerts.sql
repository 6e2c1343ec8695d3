WITH levels AS (
    SELECT location_id, measurement_datetime AS taken, max(value_normalized) AS level
    FROM {{streamed_copies}}
    WHERE parameter = 'pm25'
    GROUP BY ALL
)
SELECT high.location_id, min(high.taken) AS opened_at, low.taken AS cleared_at,
    max(high.level) AS peak_value
FROM (FROM levels WHERE level > 50) high
ASOF LEFT JOIN (FROM levels WHERE level <= 25) low
    ON high.location_id = low.location_id AND high.taken < low.taken
GROUP BY ALL
