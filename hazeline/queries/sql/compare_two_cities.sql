WITH fine AS (FROM {{build_city_daily_aqi}} WHERE parameter = 'pm25'),
a AS (SELECT measurement_date, city_avg_value AS city_a_value FROM fine WHERE city = 'Velmorán'),
b AS (SELECT measurement_date, city_avg_value AS city_b_value FROM fine WHERE city = 'Tarquesil')
SELECT * FROM a FULL JOIN b USING (measurement_date) WHERE EXISTS (FROM a) AND EXISTS (FROM b)
