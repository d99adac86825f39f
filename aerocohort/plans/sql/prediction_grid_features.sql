SELECT *
FROM (
    SELECT DISTINCT longitude AS x, latitude AS y, pixel_day AS day
    FROM usable_pixels
    WHERE collection = 'aod'
)
LEFT JOIN place_day_means USING (x, y, day)
