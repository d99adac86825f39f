WITH versions AS (
    SELECT 'old' AS version, * FROM cohort_rows
    UNION ALL BY NAME
    SELECT 'new' AS version, * FROM refreshed_rows
),
labelled AS (
    SELECT *, train_validation_set || '_' || cohort_type AS membership FROM versions
)
SELECT unique_id,
    string_agg(membership, ',' ORDER BY membership) FILTER (version = 'old') AS old_cohorts,
    string_agg(membership, ',' ORDER BY membership) FILTER (version = 'new') AS new_cohorts,
    min(value) FILTER (version = 'old') AS old_value,
    min(value) FILTER (version = 'new') AS new_value,
    count(DISTINCT (value, instant, x, y)) > 1 AS corrected
FROM labelled
GROUP BY unique_id
HAVING corrected OR old_cohorts IS DISTINCT FROM new_cohorts
