-- The data lines of the known stations' files with a usable header; reason is null if accepted.
WITH files AS (
    SELECT file_path, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM archive_files
    WHERE split_part(file_path, '/', 1) IN (SELECT 'locationid=' || location_id FROM raw_locations)
), lines AS (
    SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines
), named AS (
    SELECT d.file_path, d.line_no, d.line_text,
        trim(d.fields[list_position(h.fields, 'location_id')]) AS station,
        trim(d.fields[list_position(h.fields, 'sensors_id')]) AS sensor,
        d.fields[list_position(h.fields, 'location')] AS location,
        nullif(d.fields[list_position(h.fields, 'datetime')], '') AS time_text,
        nullif(d.fields[list_position(h.fields, 'lat')], '') AS lat_text,
        nullif(d.fields[list_position(h.fields, 'lon')], '') AS lon_text,
        d.fields[list_position(h.fields, 'parameter')] AS parameter,
        d.fields[list_position(h.fields, 'units')] AS units,
        nullif(d.fields[list_position(h.fields, 'value')], '') AS value_text
    FROM split d JOIN split h ON h.file_path = d.file_path AND h.line_no = 1
    WHERE d.line_no > 1 AND d.line_text <> '' AND list_has_all(h.fields, [
        'location_id', 'sensors_id', 'location', 'datetime', 'lat', 'lon', 'parameter', 'units', 'value'])
), typed AS (
    SELECT *,
        CASE WHEN station SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(station AS BIGINT) END AS location_id,
        CASE WHEN sensor SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(sensor AS BIGINT) END AS sensors_id,
        TRY_CAST(time_text AS TIMESTAMPTZ) AS datetime,
        TRY_CAST(lat_text AS DOUBLE) AS lat,
        TRY_CAST(lon_text AS DOUBLE) AS lon,
        TRY_CAST(value_text AS DOUBLE) AS value
    FROM named
)
SELECT file_path, line_no, line_text,
    CASE
        WHEN location_id IS NULL OR sensors_id IS NULL THEN 'bad_id'
        WHEN (lat IS NULL) <> (lat_text IS NULL) OR (lon IS NULL) <> (lon_text IS NULL)
            OR (value IS NULL) <> (value_text IS NULL) THEN 'bad_number'
        WHEN (datetime IS NULL) <> (time_text IS NULL) THEN 'bad_datetime'
    END AS reason,
    location_id, sensors_id, location, datetime, lat, lon, parameter, units, value
FROM typed
