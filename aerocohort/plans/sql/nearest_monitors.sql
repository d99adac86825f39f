SELECT x, y,
    CAST(row_number() OVER (PARTITION BY x, y ORDER BY round(distance_m, 3), other_x, other_y)
         AS INTEGER) AS nearness,
    other_x AS monitor_x, other_y AS monitor_y, distance_m
FROM place_distances
WHERE other_is_monitor AND distance_m <= 50000 AND (x <> other_x OR y <> other_y)
QUALIFY nearness <= 3
