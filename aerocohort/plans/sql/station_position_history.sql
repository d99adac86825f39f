WITH marked AS (
    SELECT *, lag([x, y]) OVER (PARTITION BY location ORDER BY instant, unique_id)
              IS DISTINCT FROM [x, y] AS moved
    FROM single_readings
    WHERE mobile = 'false' AND location IS NOT NULL AND instant IS NOT NULL AND placed
),
numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY location ORDER BY instant, unique_id) AS run
    FROM marked
)
SELECT location, CAST(run AS INTEGER) AS run_number, x, y, count(*) AS reading_count,
    min(instant) AS valid_from,
    lead(min(instant)) OVER (PARTITION BY location ORDER BY run) AS valid_to
FROM numbered
GROUP BY location, run, x, y
