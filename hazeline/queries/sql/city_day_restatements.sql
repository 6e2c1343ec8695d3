SELECT coalesce(o.city, n.city) AS city,
    coalesce(o.measurement_date, n.measurement_date) AS measurement_date,
    coalesce(o.parameter, n.parameter) AS parameter,
    CASE WHEN o.city IS NULL THEN 'added' WHEN n.city IS NULL THEN 'removed' ELSE 'restated' END
        AS change_kind,
    o.city_avg_value AS old_value, n.city_avg_value AS new_value,
    o.aqi_category AS old_category, n.aqi_category AS new_category,
    o.exceeds_who_guideline AS old_exceeds, n.exceeds_who_guideline AS new_exceeds
FROM {{build_city_daily_aqi}} o FULL JOIN {{daily_run}} n ON o.city = n.city
    AND o.measurement_date = n.measurement_date AND o.parameter IS NOT DISTINCT FROM n.parameter
WHERE o.city_avg_value IS DISTINCT FROM n.city_avg_value
