SELECT unique_id, CAST(year(instant) AS INTEGER) AS year FROM dated_readings
