WITH readings AS (
    SELECT location_id, (min(ingested_at)::DATE - datetime::DATE)::INT AS delay_days
    FROM raw_measurements
    WHERE datetime IS NOT NULL
    GROUP BY location_id, parameter, datetime
)
SELECT delay_days, count(*) AS readings, count(DISTINCT location_id) AS stations,
    100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_pct
FROM readings
GROUP BY delay_days
