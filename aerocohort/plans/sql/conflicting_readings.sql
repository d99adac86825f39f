SELECT location, parameter, instant AS measured_at, count(*) AS reading_count,
    min(unique_id) AS least_id, count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM single_readings
WHERE location IS NOT NULL AND parameter IS NOT NULL AND instant IS NOT NULL
GROUP BY location, parameter, instant
HAVING count(*) > 1
