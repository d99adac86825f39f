SELECT unique_id, train_validation_set, cohort_type, value, x, y, city, country, sourcetype, mobile,
    CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code,
    CAST(dense_rank() OVER (ORDER BY country) - 1 AS INTEGER) AS country_code,
    CAST(dense_rank() OVER (ORDER BY sourcetype) - 1 AS INTEGER) AS sourcetype_code,
    COLUMNS('_mean$')
FROM cohort_rows
JOIN satellite_features USING (x, y)
