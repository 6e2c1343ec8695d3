-- The station objects on the register's pages, flattened, with their place in the listing.
SELECT
    CASE WHEN json_type(e, '$.id') LIKE '%BIGINT' THEN TRY_CAST(e ->> 'id' AS BIGINT) END
        AS location_id,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> 'name' END AS name,
    CASE WHEN json_type(e, '$.locality') = 'VARCHAR' THEN e ->> 'locality' END AS locality,
    CASE WHEN json_type(e, '$.timezone') = 'VARCHAR' THEN e ->> 'timezone' END AS timezone,
    CASE coalesce(json_type(e, '$.isMobile'), 'absent')
        WHEN 'absent' THEN false WHEN 'BOOLEAN' THEN (e ->> 'isMobile') = 'true' END AS is_mobile,
    CASE coalesce(json_type(e, '$.isMonitor'), 'absent')
        WHEN 'absent' THEN false WHEN 'BOOLEAN' THEN (e ->> 'isMonitor') = 'true' END AS is_monitor,
    TRY_CAST(json_extract(e, '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(e, '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
    concat('[', array_to_string(
        [if(json_type(d, '$.parameter.name') = 'VARCHAR',
            json_extract(d, '$.parameter.name')::VARCHAR, 'null') FOR d IN devices], ', '), ']')
        AS parameters,
    len(devices) AS sensor_count,
    page_no,
    entry_no
FROM {{station_objects}}
