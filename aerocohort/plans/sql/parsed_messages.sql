-- Each feed message once, with its status and the fields of its reading.
WITH documents AS (
    SELECT DISTINCT message_id, unique_id, received_at AT TIME ZONE 'UTC' AS received_at,
        CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM reading_feed
)
SELECT message_id, unique_id, received_at, doc ->> '$.date.utc' AS date_utc,
    CASE WHEN regexp_full_match(date_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
         THEN TRY_CAST(date_utc AS TIMESTAMP) END AS instant,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(doc, '$.value'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN 'bad_value'
         WHEN instant IS NULL THEN 'bad_date'
         ELSE 'sound' END AS status,
    doc ->> '$.location' AS location, doc ->> '$.parameter' AS parameter,
    TRY_CAST(doc ->> '$.value' AS DOUBLE) AS value, doc ->> '$.unit' AS unit,
    doc ->> '$.city' AS city, doc ->> '$.country' AS country,
    TRY_CAST(doc ->> '$.coordinates.longitude' AS DOUBLE) AS x,
    TRY_CAST(doc ->> '$.coordinates.latitude' AS DOUBLE) AS y,
    CAST(coalesce(json_array_length(doc, '$.attribution'), 0) AS INTEGER) AS credits
FROM documents
