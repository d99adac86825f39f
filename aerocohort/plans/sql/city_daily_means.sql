WITH entries AS (
    SELECT location, value, CAST(date.local[:10] AS DATE) AS local_day,
        unnest(list_distinct(string_split(city[2:-2], ','))) AS city_name
    FROM clean_readings
    WHERE location IS NOT NULL AND local_instant IS NOT NULL
        AND starts_with(city, '[') AND ends_with(city, ']')
),
levels AS (
    SELECT city_name, local_day, location, count(*) AS n, avg(value) AS level
    FROM entries
    WHERE city_name <> ''
    GROUP BY ALL
)
SELECT city_name, local_day, CAST(sum(n) AS BIGINT) AS reading_count, count(*) AS stations,
    avg(level) AS mean_value, max(level) AS max_station_value
FROM levels
GROUP BY ALL
