SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
FROM (
    SELECT unique_id,
        if(unique_id IN (SELECT unique_id FROM readings), 'updated', 'inserted') AS origin,
        message_id, date_utc, location, parameter, value
    FROM winning_messages
    UNION ALL
    SELECT unique_id, 'archive', NULL, date.utc, location, parameter, value
    FROM single_readings
    ANTI JOIN winning_messages USING (unique_id)
)
