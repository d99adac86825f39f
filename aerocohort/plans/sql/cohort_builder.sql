SELECT * EXCLUDE (instant, day, end_date) FROM cohort_rows
