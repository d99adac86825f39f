WITH sizes AS (
    SELECT train_validation_set, cohort_type, x, y, count(*) AS row_count
    FROM cohort_rows
    GROUP BY ALL
),
known AS (
    SELECT train_validation_set, cohort_type,
        s.* EXCLUDE (day, collection, longitude, latitude, datetime)
    FROM cohort_rows c
    JOIN place_day_samples s ON s.x = c.x AND s.y = c.y AND s.day = c.day AND datetime < end_date
),
means AS (
    SELECT train_validation_set, cohort_type, x, y,
        avg(COLUMNS(* EXCLUDE (train_validation_set, cohort_type, x, y))) AS "\0_mean"
    FROM known
    GROUP BY train_validation_set, cohort_type, x, y
)
SELECT * FROM sizes LEFT JOIN means USING (train_validation_set, cohort_type, x, y)
