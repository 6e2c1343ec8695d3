-- The station objects on the register's pages, each with the list of its sensors.
WITH pages AS (
    SELECT page_no, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM station_pages
), lists AS (
    SELECT page_no, json_extract(page, '$.results[*]') AS entries
    FROM pages
    WHERE json_type(page, '$.results') = 'ARRAY'
), entries AS (
    SELECT page_no, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no FROM lists
)
SELECT *, if(json_type(e, '$.sensors') = 'ARRAY', json_extract(e, '$.sensors[*]'), []) AS devices
FROM entries
WHERE json_type(e) = 'OBJECT'
