-- The distinct places on the globe of the clean readings.
SELECT x, y, count(*) AS reading_count, bool_or(sourcetype = 'government') AS is_monitor
FROM clean_readings
WHERE on_globe
GROUP BY x, y
