WITH expected AS (
    SELECT location_id, DATE '2025-03-09' + unnest(range(8))::INT AS file_date FROM raw_locations
), counts AS (
    SELECT file_path, count(*) - count(reason) AS loaded, count(reason) AS rejected
    FROM {{archive_lines}}
    GROUP BY file_path
)
SELECT location_id, file_date,
    CASE
        WHEN f.file_path IS NULL THEN 'missing'
        WHEN body IS NULL THEN 'unreadable'
        WHEN NOT list_has_all(
            string_split(replace(rtrim(split_part(body, chr(10), 1), chr(13)), '"', ''), ','),
            ['location_id', 'sensors_id', 'location', 'datetime', 'lat', 'lon', 'parameter', 'units',
             'value']) THEN 'bad_header'
        WHEN loaded > 0 THEN 'loaded'
        ELSE 'no_rows'
    END AS status,
    coalesce(loaded, 0) AS rows_loaded,
    coalesce(rejected, 0) AS rows_rejected
FROM expected
LEFT JOIN archive_files f ON f.file_path = 'locationid=' || location_id
    || strftime(file_date, '/year=%Y/month=%m/location-') || location_id
    || strftime(file_date, '-%Y%m%d.csv.gz')
LEFT JOIN counts c ON c.file_path = f.file_path
