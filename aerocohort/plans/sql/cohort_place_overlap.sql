SELECT train_validation_set, x, y,
    count(*) FILTER (cohort_type = 'training') AS training_rows,
    count(*) FILTER (cohort_type = 'validation') AS validation_rows,
    CASE WHEN validation_rows = 0 THEN 'training_only'
         WHEN training_rows = 0 THEN 'validation_only' ELSE 'both' END AS status,
    CAST(min(day) FILTER (cohort_type = 'validation')
         - max(day) FILTER (cohort_type = 'training') AS INTEGER) AS gap_days
FROM cohort_rows
GROUP BY train_validation_set, x, y
