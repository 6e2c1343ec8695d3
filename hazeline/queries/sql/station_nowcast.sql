WITH hours AS (FROM {{hourly_means}} WHERE parameter IN ('pm25', 'pm10')),
spans AS (
    SELECT h.*, e.level AS past_level,
        greatest(0.5, min(e.level) OVER span / nullif(max(e.level) OVER span, 0)) ^ age AS weight
    FROM (SELECT *, unnest(range(12)) AS age FROM hours) h
    JOIN hours e ON e.location_id = h.location_id AND e.parameter = h.parameter
        AND e.hour_start = h.hour_start - to_hours(age)
    WINDOW span AS (PARTITION BY h.location_id, h.parameter, h.hour_start)
), levels AS (
    SELECT location_id, parameter, hour_start, any_value(level) AS hourly_mean,
        round((sum(weight * past_level) / sum(weight))::DECIMAL(28, 6), 2)::DOUBLE AS nowcast
    FROM spans
    GROUP BY ALL
    HAVING count_if(age < 3) >= 2
)
SELECT levels.*, categories[1 + len([b FOR b IN bounds IF nowcast > b])] AS aqi_category
FROM levels JOIN {{pollutant_rules}} USING (parameter)
