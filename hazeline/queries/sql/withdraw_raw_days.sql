SELECT *
FROM raw_measurements
WHERE datetime IS NULL OR datetime::DATE NOT BETWEEN '2025-03-09' AND '2025-03-16'
