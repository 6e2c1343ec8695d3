SELECT city, (row_number() OVER (ORDER BY mean_value DESC, city))::INT AS city_rank, mean_value,
    days_observed
FROM {{city_means}}
WHERE parameter = 'pm25'
QUALIFY city_rank <= 10
