-- The record objects of the successful polls.
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer
    FROM latest_polls
    WHERE http_status = 200
), lists AS (
    SELECT *, json_extract(answer, '$.results[*]') AS records
    FROM answers
    WHERE json_type(answer, '$.results') = 'ARRAY'
), elements AS (
    SELECT poll_id, location_id, polled_at,
        generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM lists
)
SELECT * FROM elements WHERE json_type(record) = 'OBJECT'
