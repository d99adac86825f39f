SELECT location, date_trunc('hour', instant) AS hour_start, count(*) FILTER (timely) AS on_time,
    count(*) FILTER (NOT timely) AS late, avg(value) FILTER (timely) AS mean_value,
    max(value) FILTER (timely) AS max_value
FROM (SELECT *, received_at <= instant + INTERVAL 48 HOUR AS timely FROM sound_messages)
WHERE location IS NOT NULL AND contains(parameter, 'pm25') AND value BETWEEN 0 AND 500
GROUP BY location, hour_start
