SELECT device_id, monitor_id, count(*) AS shared_hours, avg(device_value) AS device_mean,
    avg(monitor_value) AS monitor_mean, avg(abs(device_value - monitor_value)) AS mean_abs_error
FROM {{colocated_hours}}
GROUP BY ALL
