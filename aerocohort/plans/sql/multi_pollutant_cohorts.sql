SELECT pollutant, train_validation_set, cohort_type, cohort, count(unique_id) AS row_count,
    count(DISTINCT (x, y)) FILTER (placed) AS places, avg(value) AS mean_value
FROM pollutant_windows
LEFT JOIN single_readings
    ON day >= start_date AND day < end_date
    AND contains(parameter, pollutant) AND value BETWEEN 0 AND 500 AND placed
GROUP BY ALL
