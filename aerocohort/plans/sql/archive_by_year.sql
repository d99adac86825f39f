SELECT CAST(year(instant) AS INTEGER) AS year, parameter, count(*) AS reading_count,
    count(DISTINCT location) AS locations, min(instant) AS first_at, max(instant) AS last_at
FROM single_readings
GROUP BY ALL
