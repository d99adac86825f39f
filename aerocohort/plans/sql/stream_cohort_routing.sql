SELECT train_validation_set, cohort_type, cohort, count(*) AS row_count, avg(value) AS mean_value,
    min(instant) AS first_at, max(instant) AS last_at
FROM cohort_rows
GROUP BY ALL
