WITH hourly AS (
    SELECT x, y, sourcetype, date_trunc('hour', instant) AS hour_start, avg(value) AS level
    FROM clean_readings
    WHERE mobile = 'false'
    GROUP BY ALL
),
points AS (
    SELECT d.x, d.y, other_x AS monitor_x, other_y AS monitor_y, s.level AS cheap, m.level AS trusted,
        regr_slope(m.level, s.level) OVER pair AS slope,
        regr_intercept(m.level, s.level) OVER pair AS intercept
    FROM place_distances d
    JOIN hourly s ON s.x = d.x AND s.y = d.y AND s.sourcetype = 'other'
    JOIN hourly m ON m.x = other_x AND m.y = other_y AND m.sourcetype = 'government'
        AND m.hour_start = s.hour_start
    WHERE distance_m <= 500
    WINDOW pair AS (PARTITION BY d.x, d.y, other_x, other_y)
)
SELECT x, y, monitor_x, monitor_y, count(*) AS shared_hours, slope, intercept,
    sqrt(avg(pow(cheap - trusted, 2))) AS rmse_before,
    sqrt(avg(pow(trusted - intercept - slope * cheap, 2))) AS rmse_after
FROM points
GROUP BY x, y, monitor_x, monitor_y, slope, intercept
HAVING count(*) >= 12 AND max(cheap) - min(cheap) >= 1e-6
