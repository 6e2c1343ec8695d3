WITH sites AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY city, measurement_date)
        / count(DISTINCT measurement_date) OVER (PARTITION BY city) AS share
    FROM {{station_daily_stats}}
    WHERE parameter = 'pm25' AND city IS NOT NULL
), stations AS (
    SELECT location_id, city, count(DISTINCT measurement_date) AS days_observed,
        sum(share) AS weight, sum(share * avg_value) AS contribution
    FROM sites
    GROUP BY ALL
), days_without AS (
    SELECT s.location_id, avg(o.avg_value) AS level
    FROM stations s JOIN sites o ON o.city = s.city AND o.location_id <> s.location_id
    GROUP BY s.location_id, o.measurement_date
)
SELECT s.*, (SELECT avg(level) FROM days_without d WHERE d.location_id = s.location_id) AS mean_without
FROM stations s
