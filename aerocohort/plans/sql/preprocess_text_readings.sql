SELECT unique_id, parameter, coalesce(location, '{}') AS location, parsed.number AS value,
    coalesce(city, '{}') AS city, coalesce(country, '{}') AS country,
    coalesce(sourcetype, '{}') AS sourcetype, coalesce(mobile, '{}') AS mobile,
    strftime(parsed.utc, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_utc,
    strftime(parsed.local, '%Y-%m-%dT%H:%M:%S+0000') AS timestamp_local,
    parsed.x AS x, parsed.y AS y
FROM parsed_texts
WHERE contains(parameter, 'pm25') AND parsed.number BETWEEN 0 AND 500
    AND parsed.utc IS NOT NULL AND parsed.x IS NOT NULL AND parsed.y IS NOT NULL
