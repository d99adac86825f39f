SELECT CAST(n AS INTEGER) AS window_number,
    CAST(last_day - to_months(window_number + 1) AS DATE) AS start_date,
    CAST(start_date + to_months(1) AS DATE) AS end_date,
    start_date >= first_day AS kept
FROM date_bounds, range(48) numbers(n)
WHERE pollutant = 'pm25'
