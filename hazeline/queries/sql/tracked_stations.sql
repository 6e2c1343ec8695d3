WITH firsts AS (
    SELECT location_id, min([page_no, entry_no]) AS listed_at
    FROM {{station_entries}}
    WHERE location_id IS NOT NULL
    GROUP BY location_id
), records AS {{poll_records}}
SELECT location_id, (row_number() OVER (ORDER BY listed_at))::INT AS track_rank,
    (SELECT count(*) FROM latest_polls p WHERE p.location_id = f.location_id) AS polls,
    (SELECT count(*) FROM latest_polls p
     WHERE p.location_id = f.location_id AND http_status IS DISTINCT FROM 200) AS failed_polls,
    (SELECT count(*) FROM records r WHERE r.location_id = f.location_id) AS messages
FROM firsts f
QUALIFY track_rank <= 20
