WITH wanted AS (
    SELECT DISTINCT x, y, day, band, collection,
        TRY_CAST(floor(x / (resolution / 111319.49::DOUBLE)) AS BIGINT) AS cell_x,
        TRY_CAST(floor(y / (resolution / 111319.49::DOUBLE)) AS BIGINT) AS cell_y
    FROM clean_readings,
    (VALUES ('optical_depth_047', 'aod', 1000::DOUBLE), ('b4', 'surface', 30),
            ('avg_rad', 'nightlight', 463.83)) bands(band, collection, resolution)
),
images AS (
    SELECT collection, cell_x, cell_y, datetime, avg(coalesce(optical_depth_047, b4, avg_rad)) AS mean
    FROM usable_pixels
    GROUP BY ALL
    HAVING mean IS NOT NULL
)
SELECT x, y, day, band, max(datetime) AS sample_time, arg_max(mean, datetime) AS sample_value,
    CAST(day - CAST(max(datetime) AS DATE) AS INTEGER) AS age_days
FROM wanted w
LEFT JOIN images i
    ON i.collection = w.collection AND i.cell_x = w.cell_x AND i.cell_y = w.cell_y AND datetime < day
GROUP BY x, y, day, band
