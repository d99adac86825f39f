SELECT message_id, unique_id, coalesce(location, '{}') AS location, coalesce(city, '{}') AS city,
    coalesce(country, '{}') AS country, value,
    strftime(instant, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_utc, x, y
FROM sound_messages
WHERE contains(parameter, 'pm25') AND value BETWEEN 0 AND 500 AND isfinite(x) AND isfinite(y)
