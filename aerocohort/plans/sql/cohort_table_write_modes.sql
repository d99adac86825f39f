SELECT train_validation_set, cohort_type, count(*) AS row_count,
    count(DISTINCT unique_id) AS reading_count, sum(value) AS value_sum
FROM (
    SELECT * FROM cohort_rows WHERE cohort_type = 'training'
    UNION ALL
    SELECT * FROM cohort_rows WHERE train_validation_set = 0
)
GROUP BY ALL
