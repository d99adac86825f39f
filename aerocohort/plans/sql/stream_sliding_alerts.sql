SELECT location, time_bucket(INTERVAL 6 HOUR, instant) - to_hours(6 * back) AS window_start,
    count(*) AS reading_count, round(avg(value), 6) AS mean_value
FROM clean_readings, range(4) steps(back)
WHERE location IS NOT NULL
GROUP BY location, window_start
HAVING reading_count >= 12 AND mean_value > 35
