WITH RECURSIVE days AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY measurement_date, city) AS id, city, measurement_date AS day,
        city_avg_value, radians(if(abs(city_latitude) <= 90, city_latitude, NULL)) AS lat,
        radians(if(abs(city_longitude) <= 180, city_longitude, NULL)) AS lon
    FROM {{build_city_daily_aqi}}
    WHERE parameter = 'pm25' AND city_avg_value > 50
), links AS MATERIALIZED (
    SELECT a.id AS a_id, b.id AS b_id
    FROM days a JOIN days b ON a.city = b.city AND abs(a.day - b.day) = 1
    UNION ALL
    SELECT a.id, b.id
    FROM days a JOIN days b USING (day)
    WHERE sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
        <= sin(50 / 6371 / 2) ^ 2
), reached (id, other_id) AS (
    SELECT id, id FROM days
    UNION
    SELECT id, b_id FROM reached JOIN links ON a_id = other_id
)
SELECT min(day) AS start_date, arg_min(city, id) AS first_city, max(day) AS end_date,
    count(DISTINCT city) AS cities, count(*) AS city_days, max(city_avg_value) AS peak_value
FROM days JOIN (SELECT id, min(other_id) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event
