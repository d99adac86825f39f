-- The same from every place to the centre of every population cell.
SELECT x, y, centre_x, centre_y, size,
    2 * 6371000 * asin(least(1, sqrt(greatest(0,
        pow(sin(radians(centre_y - y) / 2), 2)
        + cos(radians(y)) * cos(radians(centre_y)) * pow(sin(radians(centre_x - x) / 2), 2)
    )))) AS distance_m
FROM globe_places
JOIN population_cells ON centre_y BETWEEN y - 1 AND y + 1
