SELECT x, y, discrete_classification AS land_class, count(*) AS pixels,
    count(*) / sum(count(*)) OVER (PARTITION BY x, y) AS share,
    row_number() OVER (PARTITION BY x, y ORDER BY count(*) DESC, land_class) = 1 AS is_dominant
FROM (
    SELECT DISTINCT x, y, floor(x / (100 / 111319.49::DOUBLE)) AS own_x,
        floor(y / (100 / 111319.49::DOUBLE)) AS own_y
    FROM clean_readings
)
JOIN usable_pixels
    ON cell_x BETWEEN own_x - 5 AND own_x + 5 AND cell_y BETWEEN own_y - 5 AND own_y + 5
WHERE discrete_classification IS NOT NULL
GROUP BY x, y, discrete_classification
