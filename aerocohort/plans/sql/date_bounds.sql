SELECT parameter AS pollutant, min(day) AS first_day, max(day) AS last_day
FROM dated_readings
WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co', 'bc')
    AND instant <= TIMESTAMP '2024-06-01'
GROUP BY parameter
