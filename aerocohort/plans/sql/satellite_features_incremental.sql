SELECT x, y, count(optical_depth_047) AS samples, avg(optical_depth_047) AS optical_depth_047_mean,
    max(datetime) AS latest_time
FROM cohort_rows
LEFT JOIN (SELECT * FROM place_day_samples WHERE optical_depth_047 IS NOT NULL) USING (x, y, day)
GROUP BY x, y
