WITH staged AS {{build_staging}}
SELECT location_id, f.measurement_date, count(*) AS pair_count,
    count(*) FILTER (f.value_normalized > c.value_normalized) AS impossible_pairs,
    sum(f.value_normalized) / nullif(sum(c.value_normalized), 0) AS fine_share
FROM staged f JOIN staged c USING (location_id, measurement_datetime)
WHERE f.parameter = 'pm25' AND c.parameter = 'pm10'
GROUP BY ALL
