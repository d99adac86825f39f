WITH levels AS (
    SELECT x, y, day, avg(value) AS value FROM clean_readings WHERE on_globe GROUP BY ALL
),
nearby AS (
    SELECT d.x, d.y, day, value AS level, 1 / pow(greatest(distance_m, 100), 2) AS weight
    FROM place_distances d
    JOIN levels l ON l.x = other_x AND l.y = other_y
    WHERE distance_m <= 25000 AND (d.x <> other_x OR d.y <> other_y)
)
SELECT x, y, day, value, count(weight) AS neighbours, sum(weight * level) / sum(weight) AS estimate
FROM levels
LEFT JOIN nearby USING (x, y, day)
GROUP BY ALL
