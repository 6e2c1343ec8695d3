SELECT * EXCLUDE (produced_at, msg_partition, msg_offset)
FROM (
    SELECT *, 'batch' AS source FROM {{build_staging}}
    UNION ALL BY NAME
    SELECT *, 'stream' AS source FROM {{streamed_copies}}
)
QUALIFY row_number() OVER (
    PARTITION BY location_id, parameter, measurement_datetime
    ORDER BY source DESC, produced_at DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
