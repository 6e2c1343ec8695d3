SELECT location_id, hour_start, m['pm25'] AS pm25_avg, m['pm10'] AS pm10_avg, m['pm1'] AS pm1_avg,
    m['um003'] AS um003_avg, m['o3'] AS o3_avg, m['no2'] AS no2_avg, m['no'] AS no_avg,
    m['nox'] AS nox_avg, m['co'] AS co_avg, m['so2'] AS so2_avg, m['temperature'] AS temperature_avg,
    m['relativehumidity'] AS relativehumidity_avg, readings
FROM (
    SELECT location_id, hour_start, map_from_entries(list((parameter, level))) AS m,
        sum(readings)::BIGINT AS readings
    FROM {{hourly_means}}
    WHERE parameter IN ('pm25', 'pm10', 'pm1', 'um003', 'o3', 'no2', 'no', 'nox', 'co', 'so2',
        'temperature', 'relativehumidity')
    GROUP BY ALL
)
