WITH entries AS (
    SELECT * FROM (SELECT NULL AS blank) LEFT JOIN daily_place_features ON true
),
numbers AS (
    SELECT * FROM entries UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS('^value$|_mean$')))
),
paired AS (
    SELECT a.name AS column_a, b.name AS column_b,
        if(b.number IS NULL, NULL, a.number) AS a, if(a.number IS NULL, NULL, b.number) AS b
    FROM numbers a
    JOIN numbers b ON (a.x, a.y, a.day) IS NOT DISTINCT FROM (b.x, b.y, b.day) AND a.name < b.name
)
SELECT column_a, column_b, count(a) AS pairs,
    CASE WHEN count(a) >= 3 AND max(a) - min(a) >= 1e-6 AND max(b) - min(b) >= 1e-6
         THEN corr(a, b) END AS correlation
FROM paired
GROUP BY column_a, column_b
