WITH converted AS (
    SELECT location, date_trunc('hour', instant) AS hour_start, parameter,
        CASE WHEN unit IN ('µg/m³', 'ug/m3') THEN value
             WHEN unit = 'ppm' THEN value * CASE parameter
                 WHEN 'no2' THEN 1882 WHEN 'o3' THEN 1963 WHEN 'so2' THEN 2620 WHEN 'co' THEN 1146 END
        END AS mass
    FROM single_readings
    WHERE location IS NOT NULL AND instant IS NOT NULL AND isfinite(value) AND value >= 0
        AND parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co')
)
SELECT location, hour_start, count(*) AS reading_count,
    avg(mass) FILTER (parameter = 'pm25') AS pm25, avg(mass) FILTER (parameter = 'pm10') AS pm10,
    avg(mass) FILTER (parameter = 'no2') AS no2, avg(mass) FILTER (parameter = 'o3') AS o3,
    avg(mass) FILTER (parameter = 'so2') AS so2, avg(mass) FILTER (parameter = 'co') AS co
FROM converted
WHERE mass IS NOT NULL
GROUP BY location, hour_start
