SELECT train_validation_set, cohort_type, start_date, end_date
FROM pollutant_windows
WHERE pollutant = 'pm25'
