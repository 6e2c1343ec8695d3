WITH mentions AS (
    SELECT page_no, entry_no, e, unnest(devices) AS d, generate_subscripts(devices, 1) AS sensor_no
    FROM {{station_objects}}
), listed AS (
    SELECT TRY_CAST(d ->> 'id' AS BIGINT) AS sensors_id,
        TRY_CAST(e ->> 'id' AS BIGINT) AS location_id,
        if(json_type(d, '$.parameter.name') = 'VARCHAR', d ->> '$.parameter.name', NULL) AS parameter,
        if(json_type(d, '$.parameter.units') = 'VARCHAR', d ->> '$.parameter.units', NULL) AS units
    FROM mentions
    WHERE json_type(d, '$.id') LIKE '%BIGINT' AND json_type(e, '$.id') LIKE '%BIGINT'
    QUALIFY row_number() OVER (
        PARTITION BY sensors_id ORDER BY page_no DESC, entry_no DESC, sensor_no DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * FROM sensors ANTI JOIN listed USING (sensors_id)
