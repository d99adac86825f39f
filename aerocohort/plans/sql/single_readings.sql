-- Each archived reading once.
SELECT DISTINCT * FROM dated_readings
