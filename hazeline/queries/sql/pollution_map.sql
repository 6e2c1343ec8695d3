SELECT city, latitude, longitude, mean_value FROM {{city_means}} WHERE parameter = 'pm25'
