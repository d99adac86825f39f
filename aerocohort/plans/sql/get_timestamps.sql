SELECT unique_id, date,
    strftime(parsed.utc, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_utc,
    strftime(parsed.local, '%Y-%m-%dT%H:%M:%S+0000') AS timestamp_local
FROM parsed_texts
WHERE parsed.utc IS NOT NULL
