SELECT cell_x, cell_y, CAST(date_trunc('month', pixel_day) AS DATE) AS month_start,
    count(*) AS samples, CAST(count(DISTINCT pixel_day) AS INTEGER) AS clear_days,
    median(optical_depth_047) AS median_aod, max(optical_depth_047) AS max_aod,
    median_aod - any_value(usual) AS anomaly
FROM (
    SELECT *, median(optical_depth_047) OVER (PARTITION BY cell_x, cell_y) AS usual
    FROM usable_pixels
    WHERE optical_depth_047 IS NOT NULL
)
GROUP BY cell_x, cell_y, month_start
