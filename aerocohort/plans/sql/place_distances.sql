-- The great-circle distance between every two places that are less than a degree apart in latitude.
SELECT a.x, a.y, b.x AS other_x, b.y AS other_y, b.is_monitor AS other_is_monitor,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.y - a.y) / 2), 2)
        + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)
    ))) AS distance_m
FROM globe_places a
JOIN globe_places b ON b.y BETWEEN a.y - 1 AND a.y + 1
