WITH respelled AS (
    SELECT l.* REPLACE (coalesce(preferred_name, nullif(l.locality, '')) AS locality)
    FROM raw_locations l LEFT JOIN {{city_name_variants}} v ON v.locality = l.locality
), suggestions AS (
    WITH raw_locations AS (FROM respelled) FROM {{nearest_city_for_stations}}
), raw_locations AS (
    SELECT location_id, coalesce(locality, suggested_city) AS locality
    FROM respelled LEFT JOIN suggestions USING (location_id)
)
SELECT * FROM {{build_city_daily_aqi}}
