SELECT p.x, p.y, radius_m, count(size) AS cells, coalesce(sum(size), 0) AS people
FROM (SELECT x, y, unnest([1000, 3000, 5000]) AS radius_m FROM globe_places) p
LEFT JOIN population_distances d
    ON d.x = p.x AND d.y = p.y AND distance_m <= radius_m
    AND abs(centre_x) <= 180 AND abs(centre_y) <= 90
GROUP BY ALL
