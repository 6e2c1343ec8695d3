WITH loaded AS (
    SELECT location_id, sensors_id, datetime AS taken,
        first(value ORDER BY ingested_at DESC, value) AS loaded
    FROM raw_measurements
    WHERE value >= 0 AND value < 10000
    GROUP BY ALL
), streamed AS (
    SELECT location_id, sensors_id, datetime_utc AS taken,
        first(value ORDER BY consumed_at DESC, value) AS streamed
    FROM raw_measurements_stream
    WHERE value >= 0 AND value < 10000
    GROUP BY ALL
)
SELECT location_id, taken::DATE AS measurement_date,
    count(*) FILTER (streamed IS NULL) AS batch_only, count(*) FILTER (loaded IS NULL) AS stream_only,
    count(*) FILTER (loaded = streamed) AS matching, count(*) FILTER (loaded <> streamed) AS differing
FROM loaded FULL JOIN streamed USING (location_id, sensors_id, taken)
WHERE location_id IS NOT NULL AND sensors_id IS NOT NULL AND taken IS NOT NULL
GROUP BY ALL
