SELECT unique_id, train_validation_set, cohort_type, cohort, location, city, country, value,
    timestamp_utc, coalesce(timestamp_local, '') AS timestamp_local, x, y
FROM cohort_rows
