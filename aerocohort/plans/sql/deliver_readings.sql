SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(*) AS row_count
FROM dated_readings
GROUP BY ALL
