-- Every day that some lookup samples is listed, and consecutive days make one request.
WITH lookups AS (
    SELECT collection, period, day,
        CAST(floor(x / (resolution / 111319.49::DOUBLE)) AS BIGINT) AS cell_x,
        CAST(floor(y / (resolution / 111319.49::DOUBLE)) AS BIGINT) AS cell_y
    FROM (SELECT DISTINCT x, y, day FROM cohort_rows),
    (VALUES ('aod', 1000::DOUBLE, 2), ('surface', 30, 8), ('nightlight', 463.83, 30),
            ('weather', 27830, 1), ('population', 1000, NULL), ('landcover', 100, NULL)
    ) g(collection, resolution, period)
),
sampled AS (
    SELECT collection, cell_x, cell_y, if(period IS NULL, NULL, day + later::INTEGER) AS needed,
        count(*) FILTER (later = 0) AS place_days
    FROM (SELECT *, unnest(range(coalesce(period, 1))) AS later FROM lookups)
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY collection, cell_x, cell_y ORDER BY needed) AS n
    FROM sampled
)
SELECT collection, cell_x, cell_y, min(needed) AS first_day, max(needed) AS last_day,
    CAST(sum(place_days) AS BIGINT) AS place_days
FROM numbered
GROUP BY collection, cell_x, cell_y, needed - n::INTEGER
