WITH points AS (
    SELECT country, value, optical_depth_047_mean AS aod,
        regr_slope(value, aod) OVER (PARTITION BY country) AS slope,
        regr_intercept(value, aod) OVER (PARTITION BY country) AS intercept
    FROM daily_place_features
    WHERE country IS NOT NULL AND aod IS NOT NULL
)
SELECT country, count(*) AS place_days, slope, intercept,
    sqrt(avg(pow(value - intercept - slope * aod, 2))) AS rmse,
    CASE WHEN max(value) - min(value) >= 1e-6 THEN 1 - rmse * rmse / var_pop(value) END AS r_squared
FROM points
GROUP BY country, slope, intercept
HAVING count(*) >= 30 AND max(aod) - min(aod) >= 1e-6
