WITH months AS (
    SELECT window_number AS train_validation_set, cohort_type,
        if(cohort_type = 'training', first_day, start_date) AS opens,
        if(cohort_type = 'training', start_date, end_date) AS closes
    FROM validation_window
    JOIN date_bounds ON pollutant = 'pm25' AND kept,
    (VALUES ('training'), ('validation')) kinds(cohort_type)
),
sized AS (
    SELECT train_validation_set, cohort_type,
        concat_ws('_', train_validation_set, opens, closes) AS cohort,
        (SELECT count(*) FROM single_readings WHERE day >= opens AND day < closes) AS raw_rows,
        (SELECT count(*) FROM clean_readings WHERE day >= opens AND day < closes) AS clean_rows
    FROM months
)
SELECT *, raw_rows = 0 AS is_empty FROM sized
