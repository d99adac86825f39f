SELECT location, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows, count(*) AS estimated_rows
FROM readings
WHERE location IS NOT NULL
GROUP BY location
QUALIFY 100 * estimated_rows >= total_rows
