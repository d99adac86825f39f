WITH polluted AS (
    SELECT location, day, round(avg(value), 6) AS level
    FROM clean_readings
    WHERE location IS NOT NULL
    GROUP BY ALL
    HAVING level > 35
),
marked AS (
    SELECT *, lag(day) OVER (PARTITION BY location ORDER BY day) IS DISTINCT FROM day - 1 AS opens
    FROM polluted
),
started AS (
    SELECT *, max(day) FILTER (opens) OVER (PARTITION BY location ORDER BY day) AS start_day
    FROM marked
)
SELECT location, start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS day_count,
    avg(level) AS mean_level, max(level) AS peak_level,
    first(day ORDER BY level DESC, day) AS peak_day
FROM started
GROUP BY location, start_day
HAVING count(*) >= 2
