SELECT unique_id, parameter, coalesce(location, '{}') AS location, value,
    coalesce(city, '{}') AS city, coalesce(country, '{}') AS country,
    coalesce(sourcetype, '{}') AS sourcetype, coalesce(mobile, '{}') AS mobile,
    strftime(instant, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_utc,
    strftime(local_instant, '%Y-%m-%dT%H:%M:%S+0000') AS timestamp_local, x, y
FROM dated_readings
WHERE contains(parameter, 'pm25') AND value BETWEEN 0 AND 500 AND instant IS NOT NULL AND placed
