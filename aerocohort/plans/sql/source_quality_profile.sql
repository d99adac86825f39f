SELECT sourcename, CAST(sum(copies) AS BIGINT) AS delivered, count(*) AS reading_count,
    count(*) FILTER (instant IS NULL) AS no_instant,
    count(*) FILTER (instant > TIMESTAMP '2024-06-01') AS future,
    count(*) FILTER (instant <> local_instant) AS clock_mismatch,
    count(*) FILTER (value IS NULL OR isnan(value)) AS no_value,
    count(*) FILTER (value < 0) AS negative,
    count(*) FILTER (value > 500 AND NOT isnan(value)) AS extreme,
    count(*) FILTER (NOT placed) AS no_place,
    count(*) FILTER (NOT on_globe) AS off_globe
FROM single_readings
JOIN (SELECT unique_id, count(*) AS copies FROM readings GROUP BY unique_id) USING (unique_id)
GROUP BY sourcename
