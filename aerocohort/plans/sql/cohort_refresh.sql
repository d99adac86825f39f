WITH old_rows AS (
    SELECT train_validation_set, cohort_type, unique_id, (value, instant, x, y) AS was
    FROM cohort_rows
),
new_rows AS (
    SELECT train_validation_set, cohort_type, unique_id, (value, instant, x, y) AS now
    FROM refreshed_rows
),
matched AS (
    SELECT * FROM old_rows FULL JOIN new_rows USING (train_validation_set, cohort_type, unique_id)
),
labels AS (
    SELECT train_validation_set, cohort_type, cohort AS old_cohort, new_cohort
    FROM (SELECT * FROM pollutant_windows WHERE pollutant = 'pm25')
    FULL JOIN refreshed_windows USING (train_validation_set, cohort_type)
)
SELECT train_validation_set, cohort_type, old_cohort, new_cohort,
    count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
    count(*) FILTER (was <> now) AS changed, count(*) FILTER (was = now) AS unchanged,
    count(now) AS row_count
FROM labels
LEFT JOIN matched USING (train_validation_set, cohort_type)
GROUP BY ALL
