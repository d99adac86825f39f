-- Every pollutant's three yearly validation windows, and the training window before each.
WITH spans AS (
    SELECT pollutant, first_day, CAST(last_day - to_months(12 * n + 3) AS DATE) AS split_day,
        CAST(row_number() OVER (PARTITION BY pollutant ORDER BY n) - 1 AS INTEGER) AS number
    FROM date_bounds, (VALUES (0), (1), (2)) numbers(n)
    WHERE split_day >= first_day
)
SELECT pollutant, number AS train_validation_set, cohort_type,
    if(cohort_type = 'training', first_day, split_day) AS start_date,
    if(cohort_type = 'training', split_day, CAST(split_day + to_months(3) AS DATE)) AS end_date,
    concat_ws('_', number, start_date, end_date) AS cohort
FROM spans, (VALUES ('training'), ('validation')) kinds(cohort_type)
