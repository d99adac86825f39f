SELECT unique_id, location, parameter, instant AS measured_at
FROM dated_readings
WHERE day >= DATE '2021-01-01' AND day < DATE '2024-06-01'
