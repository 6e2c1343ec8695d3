-- Each pollutant's guideline, and the inclusive upper bounds of all but its last index category.
SELECT *, [
    'Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous'
] AS categories
FROM (
    VALUES ('pm25', 15, [15, 25, 50, 100, 250]), ('pm10', 45, [45, 100, 150]),
        ('no2', 25, NULL), ('o3', 100, NULL)
) rules (parameter, guideline, bounds)
