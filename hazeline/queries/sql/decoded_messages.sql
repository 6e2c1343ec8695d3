-- Every message with its reading; reason is null if the message is accepted.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS payload FROM topic_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM texts
), members AS (
    SELECT *,
        if(coalesce(json_extract(j, '$.location_id')::VARCHAR, 'null') IN ('null', '0', '""'),
           j ->> '$.locationsId', j ->> '$.location_id') AS station,
        j ->> '$.sensorsId' AS sensor,
        j ->> '$.value' AS amount,
        if(json_type(j, '$.datetime') = 'OBJECT', j ->> '$.datetime.utc', j ->> '$.datetime') AS taken,
        j ->> '$.datetime.local' AS datetime_local,
        j ->> '$.coordinates.latitude' AS north,
        j ->> '$.coordinates.longitude' AS east,
        j ->> '$.produced_at' AS sent
    FROM documents
), typed AS (
    SELECT *,
        CASE WHEN station SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(station AS BIGINT) END AS location_id,
        CASE WHEN sensor SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(sensor AS BIGINT) END AS sensors_id,
        TRY_CAST(amount AS DOUBLE) AS value,
        TRY_CAST(taken AS TIMESTAMPTZ) AS datetime_utc,
        TRY_CAST(north AS DOUBLE) AS latitude,
        TRY_CAST(east AS DOUBLE) AS longitude,
        TRY_CAST(sent AS TIMESTAMPTZ) AS produced_at
    FROM members
)
SELECT msg_partition, msg_offset, msg_key, msg_value, appended_at,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'bad_encoding'
        WHEN j IS NULL THEN 'bad_json'
        WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
        WHEN [station IS NULL, sensor IS NULL, amount IS NULL, taken IS NULL, north IS NULL,
              east IS NULL, sent IS NULL]
          <> [location_id IS NULL, sensors_id IS NULL, value IS NULL, datetime_utc IS NULL,
              latitude IS NULL, longitude IS NULL, produced_at IS NULL] THEN 'bad_field'
    END AS reason,
    location_id, sensors_id, value, datetime_utc, datetime_local, latitude, longitude, produced_at
FROM typed
