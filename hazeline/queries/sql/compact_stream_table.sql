SELECT * EXCLUDE (consumed_at), min(consumed_at) AS consumed_at, count(*) AS copies
FROM raw_measurements_stream
GROUP BY ALL
