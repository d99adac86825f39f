WITH aerosol AS (
    SELECT CAST(floor(longitude / (27830 / 111319.49::DOUBLE)) AS BIGINT) AS cell_x,
        CAST(floor(latitude / (27830 / 111319.49::DOUBLE)) AS BIGINT) AS cell_y,
        pixel_day AS day, count(*) AS n, count(optical_depth_047) / count(*) AS clear_share,
        avg(optical_depth_047) AS aod
    FROM located_pixels
    WHERE collection = 'aod'
    GROUP BY 1, 2, 3
),
weather AS (
    SELECT cell_x, cell_y, pixel_day AS day, avg(relative_humidity_2m_above_ground) AS humidity
    FROM usable_pixels
    WHERE collection = 'weather'
    GROUP BY ALL
)
SELECT cell_x, cell_y, day, coalesce(n, 0) AS pixels, clear_share, aod, humidity
FROM aerosol
FULL JOIN weather USING (cell_x, cell_y, day)
