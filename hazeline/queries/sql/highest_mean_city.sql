SELECT parameter, city, mean_value, days_observed
FROM {{city_means}}
WHERE parameter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY mean_value DESC, city) = 1
