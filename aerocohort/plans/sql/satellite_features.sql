SELECT x, y, avg(COLUMNS(* EXCLUDE (x, y, day))) AS "\0_mean"
FROM (SELECT * FROM (SELECT x, y, day FROM cohort_rows) LEFT JOIN place_day_bands USING (x, y, day))
GROUP BY x, y
