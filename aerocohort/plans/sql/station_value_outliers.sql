WITH centred AS (
    SELECT unique_id, location, value, median(value) OVER (PARTITION BY location) AS median_value
    FROM clean_readings
    WHERE location IS NOT NULL
),
scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY location) AS spread FROM centred
)
SELECT *, (value - median_value) / (1.4826 * spread) AS score
FROM scaled
WHERE spread > 0 AND abs(score) > 3.5
