SELECT train_validation_set, cohort_type, start_date, end_date,
    count(unique_id) AS cohort_rows, count(unique_id) AS feature_rows,
    count(DISTINCT (x, y)) FILTER (unique_id IS NOT NULL) AS places,
    count(*) FILTER (known_means = 13) AS complete_rows,
    avg(value) AS mean_value, avg(optical_depth_047_mean) AS mean_aod
FROM time_splitter
LEFT JOIN (SELECT *, list_count([*COLUMNS('_mean$')]) AS known_means FROM feature_builder)
    USING (train_validation_set, cohort_type)
GROUP BY ALL
