SELECT min(timestamp_utc) AS first_timestamp, max(timestamp_utc) AS last_timestamp FROM cohort_rows
