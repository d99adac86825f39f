SELECT unique_id, max(instant) OVER previous AS previous_at,
    avg(value) OVER previous AS previous_value, count(*) OVER last_day AS count_24h,
    avg(value) OVER last_day AS mean_24h, max(value) OVER last_day AS max_24h
FROM clean_readings
WHERE location IS NOT NULL
WINDOW
    previous AS (PARTITION BY location ORDER BY instant GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING),
    last_day AS (PARTITION BY location ORDER BY instant
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
