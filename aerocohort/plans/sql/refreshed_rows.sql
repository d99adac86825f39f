-- Each clean reading of the corrected archive once for every window that holds its day.
SELECT train_validation_set, cohort_type, unique_id, value, instant, x, y
FROM corrected_archive
JOIN refreshed_windows ON instant >= opens AND instant < closes
WHERE contains(parameter, 'pm25') AND value BETWEEN 0 AND 500 AND isfinite(x) AND isfinite(y)
