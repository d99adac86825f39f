SELECT * FROM cohort_builder
