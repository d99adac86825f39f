WITH levels AS (
    SELECT location, day, round(avg(value), 6) AS level
    FROM clean_readings
    WHERE location IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT location, CAST(year(day) AS INTEGER) AS year, level,
        count(*) OVER (PARTITION BY location, year(day) ORDER BY level) AS at_or_below,
        count(*) OVER (PARTITION BY location, year(day)) AS in_year
    FROM levels
)
SELECT location, year, count(*) AS days,
    count(*) / dayofyear(make_date(year, 12, 31)) AS completeness, avg(level) AS mean_level,
    min(level) FILTER (100 * at_or_below >= 98 * in_year) AS p98_level,
    count(*) FILTER (level > 35) AS polluted_days
FROM ranked
GROUP BY location, year
