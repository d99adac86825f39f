SELECT x, y, day, avg(COLUMNS(* EXCLUDE (x, y, day))) AS "\0_mean"
FROM place_day_bands
GROUP BY x, y, day
