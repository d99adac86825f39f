-- The windows of the corrected archive, a month after the archive closed.
WITH bounds AS (
    SELECT CAST(min(instant) AS DATE) AS first_day, CAST(max(instant) AS DATE) AS last_day
    FROM corrected_archive
    WHERE parameter = 'pm25' AND instant <= TIMESTAMP '2024-07-01'
)
SELECT n AS train_validation_set, cohort_type,
    CAST(last_day - to_months(12 * n + 3) AS DATE) AS split_day,
    if(cohort_type = 'training', first_day, split_day) AS opens,
    if(cohort_type = 'training', split_day, CAST(split_day + to_months(3) AS DATE)) AS closes,
    concat_ws('_', n, opens, closes) AS new_cohort
FROM bounds, (VALUES (0), (1), (2)) numbers(n),
    (VALUES ('training'), ('validation')) kinds(cohort_type)
WHERE split_day >= first_day
