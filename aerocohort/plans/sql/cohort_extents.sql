SELECT train_validation_set, cohort_type, count(*) AS row_count,
    min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp,
    min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north
FROM cohort_rows
GROUP BY ALL
