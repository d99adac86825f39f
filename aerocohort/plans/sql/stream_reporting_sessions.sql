WITH gaps AS (
    SELECT location, instant,
        epoch_us(instant) - epoch_us(lag(instant) OVER (PARTITION BY location ORDER BY instant)) AS gap,
        coalesce(gap > 3 * 3600e6, false) AS opens
    FROM sound_messages
    WHERE location IS NOT NULL
)
SELECT location, min(instant) AS first_at, max(instant) AS last_at, count(*) AS messages,
    max(gap) FILTER (opens) // 1000000 AS silence_seconds
FROM (SELECT *, count_if(opens) OVER (PARTITION BY location ORDER BY instant) AS spell FROM gaps)
GROUP BY location, spell
