WITH fixed AS (
    SELECT *, count(*) OVER (PARTITION BY x, y, year(day), country) AS votes
    FROM clean_readings
    WHERE mobile = 'false'
),
levels AS (
    SELECT x, y, CAST(year(day) AS INTEGER) AS year, avg(value) AS level,
        first(country ORDER BY votes DESC, country) FILTER (country IS NOT NULL) AS country
    FROM fixed
    GROUP BY ALL
),
assigned AS (
    SELECT * FROM levels
    JOIN population_distances USING (x, y)
    WHERE distance_m <= 10000 AND size > 0
    QUALIFY row_number() OVER (
        PARTITION BY centre_x, centre_y, year ORDER BY round(distance_m, 3), x, y) = 1
)
SELECT year, country, count(*) AS cells, sum(size) AS people,
    sum(size * level) / sum(size) AS exposure
FROM assigned
GROUP BY ALL
