WITH levels AS (
    SELECT x, y, day, count(*) AS reading_count, avg(value) AS value,
        first(country ORDER BY votes DESC, country) FILTER (country IS NOT NULL) AS country
    FROM (SELECT *, count(*) OVER (PARTITION BY x, y, day, country) AS votes FROM clean_readings)
    GROUP BY x, y, day
)
SELECT * FROM levels LEFT JOIN place_day_means USING (x, y, day)
