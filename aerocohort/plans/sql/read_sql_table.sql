SELECT cohort, cohort_type, sourcename, count(*) AS row_count, avg(value) AS mean_value
FROM cohort_rows
GROUP BY ALL
