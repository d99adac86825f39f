SELECT unique_id, value, count(*) AS samples, avg(optical_depth_047) AS optical_depth_047_mean
FROM clean_readings
JOIN place_day_samples USING (x, y, day)
WHERE optical_depth_047 IS NOT NULL
GROUP BY unique_id, value
