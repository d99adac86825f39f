-- Each reading as the messages of the feed leave it.
SELECT unique_id, parameter, value, instant, x, y FROM winning_messages
UNION ALL
SELECT unique_id, parameter, value, instant, x, y
FROM single_readings
ANTI JOIN winning_messages USING (unique_id)
