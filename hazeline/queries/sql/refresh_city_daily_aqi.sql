SELECT *, EXISTS (
    FROM raw_measurements r JOIN raw_locations USING (location_id)
    WHERE ingested_at >= '2025-03-13 00:00:00Z' AND value >= 0 AND value < 10000
        AND locality = f.city AND datetime::DATE = f.measurement_date
        AND r.parameter IS NOT DISTINCT FROM f.parameter) AS refreshed
FROM {{build_city_daily_aqi}} f
