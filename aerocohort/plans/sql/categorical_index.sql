SELECT unique_id, train_validation_set, cohort_type, city, country, sourcetype,
    CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code,
    CAST(dense_rank() OVER (ORDER BY country) - 1 AS INTEGER) AS country_code,
    CAST(dense_rank() OVER (ORDER BY sourcetype) - 1 AS INTEGER) AS sourcetype_code
FROM cohort_rows
