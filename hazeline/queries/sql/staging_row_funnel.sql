WITH fates AS (
    SELECT location_id,
        CASE WHEN datetime IS NULL THEN 'no_time'
             WHEN value IS NULL OR isnan(value) THEN 'no_value'
             WHEN value < 0 THEN 'negative'
             WHEN value >= 10000 THEN 'too_large'
             ELSE 'valid' END AS fate
    FROM raw_measurements
), kept AS (
    SELECT location_id, count(*) AS kept FROM {{build_staging}} GROUP BY location_id
)
SELECT location_id, count(*) AS raw_rows,
    count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'no_value') AS no_value,
    count(*) FILTER (fate = 'negative') AS negative,
    count(*) FILTER (fate = 'too_large') AS too_large,
    count(*) FILTER (fate = 'valid') - coalesce(kept, 0) AS duplicates,
    coalesce(kept, 0) AS staged,
    if(locality IS NULL, 0, staged) AS in_city_facts
FROM fates LEFT JOIN kept USING (location_id) LEFT JOIN raw_locations USING (location_id)
GROUP BY location_id, kept, locality
