WITH new_dim AS {{build_station_dim}},
earlier_rows AS (FROM raw_measurements WHERE ingested_at < '2025-03-13 00:00:00Z'),
raw_measurements AS (FROM earlier_rows)
SELECT n.*, o.reliability_tier AS previous_tier,
    n.total_readings - coalesce(o.total_readings, 0) AS added_readings
FROM new_dim n LEFT JOIN {{build_station_dim}} o USING (location_id)
