SELECT unique_id, location, instant AS measured_at
FROM dated_readings
WHERE parameter = 'pm25' AND instant <= TIMESTAMP '2024-06-01'
