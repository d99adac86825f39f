WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location, parameter ORDER BY instant, unique_id)
        - row_number() OVER (PARTITION BY location, parameter, value ORDER BY instant, unique_id)
        AS run
    FROM single_readings
    WHERE location IS NOT NULL AND parameter IS NOT NULL AND instant IS NOT NULL AND isfinite(value)
)
SELECT first(unique_id ORDER BY instant, unique_id) AS first_id, location, parameter, value,
    count(*) AS reading_count, min(instant) AS first_at, max(instant) AS last_at
FROM numbered
GROUP BY location, parameter, value, run
HAVING count(*) >= 6
