WITH wanted AS (
    SELECT DISTINCT x, y, day, floor(x / (1000 / 111319.49::DOUBLE)) AS own_x,
        floor(y / (1000 / 111319.49::DOUBLE)) AS own_y
    FROM clean_readings
),
clear AS (
    SELECT cell_x, cell_y, pixel_day, avg(optical_depth_047) AS aod
    FROM usable_pixels
    WHERE optical_depth_047 IS NOT NULL
    GROUP BY ALL
)
SELECT x, y, day, cell_x, cell_y,
    CAST(pow(cell_x - own_x, 2) + pow(cell_y - own_y, 2) AS INTEGER) AS squared_offset, aod
FROM wanted
LEFT JOIN clear ON pixel_day = day AND abs(cell_x - own_x) <= 3 AND abs(cell_y - own_y) <= 3
QUALIFY row_number() OVER (PARTITION BY x, y, day ORDER BY squared_offset, cell_x, cell_y) = 1
