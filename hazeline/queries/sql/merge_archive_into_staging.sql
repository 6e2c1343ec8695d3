WITH stored AS {{build_staging}},
raw_measurements AS (SELECT *, 0 AS ingested_at FROM {{backfill_archive}}),
incoming AS {{build_staging}}
SELECT i.*,
    CASE WHEN s.location_id IS NULL THEN 'inserted'
         WHEN (i.sensors_id, i.location, i.latitude, i.longitude, i.units, i.value) IS NOT DISTINCT FROM
              (s.sensors_id, s.location, s.latitude, s.longitude, s.units, s.value) THEN 'confirmed'
         ELSE 'updated' END AS merge_action
FROM incoming i LEFT JOIN stored s ON i.location_id = s.location_id
    AND i.measurement_datetime = s.measurement_datetime AND i.parameter IS NOT DISTINCT FROM s.parameter
UNION ALL
SELECT s.*, 'untouched'
FROM stored s ANTI JOIN incoming i ON i.location_id = s.location_id
    AND i.measurement_datetime = s.measurement_datetime AND i.parameter IS NOT DISTINCT FROM s.parameter
