WITH shares AS (
    SELECT train_validation_set, country, value, cohort_type = 'training' AS trains,
        count_if(trains) OVER up_to / count_if(trains) OVER whole AS training_share,
        count_if(NOT trains) OVER up_to / count_if(NOT trains) OVER whole AS validation_share
    FROM cohort_rows
    WINDOW whole AS (PARTITION BY train_validation_set, country),
        up_to AS (PARTITION BY train_validation_set, country ORDER BY value)
)
SELECT train_validation_set, country,
    count(*) FILTER (trains) AS training_rows, count(*) FILTER (NOT trains) AS validation_rows,
    avg(value) FILTER (trains) AS training_mean, avg(value) FILTER (NOT trains) AS validation_mean,
    max(abs(training_share - validation_share)) AS max_gap
FROM shares
GROUP BY train_validation_set, country
HAVING training_rows > 0 AND validation_rows > 0
