WITH centred AS (
    SELECT *, median(value_normalized) OVER (PARTITION BY location_id, parameter) AS series_median
    FROM {{build_staging}}
    WHERE parameter IS NOT NULL
), spreads AS (
    SELECT location_id, parameter, median(abs(value_normalized - series_median)) AS spread
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 24 AND spread >= 0.000001
)
SELECT location_id, parameter, measurement_datetime, value_normalized, series_median,
    (value_normalized - series_median) / spread AS score
FROM centred JOIN spreads USING (location_id, parameter)
WHERE round(score, 6) > 10
