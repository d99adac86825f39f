WITH RECURSIVE
links AS MATERIALIZED (SELECT x, y, other_x, other_y FROM place_distances WHERE distance_m <= 100),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.x, r.y, l.other_x, l.other_y
    FROM reached r
    JOIN links l ON l.x = r.other_x AND l.y = r.other_y
)
SELECT r.x, r.y, min([other_x, other_y])[1] AS site_x, min([other_x, other_y])[2] AS site_y,
    count(*) AS site_places, CAST(sum(reading_count) AS BIGINT) AS site_readings
FROM reached r
JOIN globe_places p ON p.x = other_x AND p.y = other_y
GROUP BY r.x, r.y
