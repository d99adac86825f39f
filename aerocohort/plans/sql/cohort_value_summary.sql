SELECT train_validation_set, cohort_type, country, count(*) AS row_count,
    count(DISTINCT (x, y)) AS places, avg(value) AS mean_value, stddev_samp(value) AS sd_value,
    quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.95) AS p95_value
FROM cohort_rows
GROUP BY train_validation_set, cohort_type, ROLLUP (country)
