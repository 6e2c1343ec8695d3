WITH active AS (SELECT DISTINCT location_id, measurement_date AS day FROM {{build_staging}}),
spans AS (
    SELECT location_id, min(day) AS first_day, max(max(day)) OVER () AS last_day
    FROM active
    GROUP BY location_id
), calendar AS (
    SELECT location_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM spans
), silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY location_id ORDER BY day))::INT AS island
    FROM calendar ANTI JOIN active USING (location_id, day)
)
SELECT location_id, min(day) AS start_date, max(day) AS end_date, count(*) AS outage_days,
    max(day) = last_day AS ongoing
FROM silent
GROUP BY location_id, island, last_day
