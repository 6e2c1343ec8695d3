WITH times AS (
    SELECT DISTINCT location_id, datetime_utc AS taken
    FROM {{accepted_messages}}
    WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL
), pauses AS (
    SELECT *, taken - lag(taken) OVER (PARTITION BY location_id ORDER BY taken) AS pause FROM times
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 3 HOUR)
        OVER (PARTITION BY location_id ORDER BY taken) AS session_no
    FROM pauses
)
SELECT location_id, min(taken) AS first_at, max(taken) AS last_at, count(*) AS report_times
FROM numbered
GROUP BY location_id, session_no
