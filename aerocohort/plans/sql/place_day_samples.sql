-- The matching pixels of every place and day that has a clean reading or a usable aerosol pixel.
WITH wanted AS (
    SELECT x, y, day FROM clean_readings
    UNION
    SELECT longitude, latitude, pixel_day FROM usable_pixels WHERE collection = 'aod'
),
cells AS (
    SELECT x, y, day, collection, TRY_CAST(floor(x / side) AS BIGINT) AS cell_x,
        TRY_CAST(floor(y / side) AS BIGINT) AS cell_y
    FROM wanted, (SELECT DISTINCT collection, side FROM usable_pixels)
)
SELECT * EXCLUDE (cell_x, cell_y, period, image_id, time, side, pixel_day)
FROM cells
JOIN usable_pixels USING (collection, cell_x, cell_y)
WHERE period IS NULL OR (pixel_day >= day AND pixel_day < day + period)
