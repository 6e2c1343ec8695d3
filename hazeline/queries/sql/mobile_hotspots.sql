WITH fine AS (
    SELECT location_id, measurement_datetime AS taken, value_normalized AS level,
        is_mobile IS TRUE AS moves,
        if(is_mobile, s.latitude, l.latitude) AS lat, if(is_mobile, s.longitude, l.longitude) AS lon
    FROM {{build_staging}} s JOIN raw_locations l USING (location_id)
    WHERE parameter = 'pm25' AND (is_mobile OR is_monitor)
), located AS (
    FROM fine WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), offers AS (
    SELECT a.location_id, a.taken, b.location_id AS monitor, b.taken AS reported, b.level AS background,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
    FROM located a JOIN located b ON epoch_us(b.taken)
        BETWEEN epoch_us(a.taken) - 3600000000 AND epoch_us(a.taken)
    WHERE a.moves AND NOT b.moves
), chosen AS (
    FROM offers WHERE km <= 25
    QUALIFY row_number() OVER (
        PARTITION BY location_id, taken ORDER BY round(km, 6), monitor, reported DESC) = 1
)
SELECT floor(lat * 128) / 128 AS cell_lat, floor(lon * 128) / 128 AS cell_lon, count(*) AS readings,
    count(background) AS matched, avg(level) FILTER (background IS NOT NULL) AS mobile_mean,
    avg(background) AS background_mean, mobile_mean / nullif(background_mean, 0) AS excess_ratio
FROM located LEFT JOIN chosen USING (location_id, taken)
WHERE moves
GROUP BY cell_lat, cell_lon
