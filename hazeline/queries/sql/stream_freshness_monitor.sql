SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS messages, count(reason) AS rejected,
    count(*) FILTER (age > 7200) AS stale, count(*) FILTER (age < 0) AS ahead_of_clock,
    avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM (
    SELECT *, if(reason IS NULL, (epoch_us(appended_at) - epoch_us(datetime_utc)) / 1e6, NULL) AS age
    FROM {{decoded_messages}}
)
GROUP BY ALL
