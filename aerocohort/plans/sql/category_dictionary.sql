SELECT feature, category,
    CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS code,
    count(*) FILTER (cohort_type = 'training') AS training_rows,
    count(*) FILTER (cohort_type = 'validation') AS validation_rows
FROM (
    SELECT cohort_type, unnest(['city', 'country', 'sourcetype']) AS feature,
        unnest([city, country, sourcetype]) AS category
    FROM cohort_rows
)
GROUP BY feature, category
