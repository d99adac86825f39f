-- Every text reading with its number, instants and place, each null where there is none.
WITH fields AS (
    SELECT *,
        regexp_extract(date, '(?s)^\{utc=(.*?), local=(.*)\}$', 1) AS utc_text,
        regexp_extract(date, '(?s)^\{utc=(.*?), local=(.*)\}$', 2) AS local_text,
        [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
         FOR t IN [value,
                   regexp_extract(coordinates, '(?s)^\{latitude=(.*), longitude=(.*)\}$', 2),
                   regexp_extract(coordinates, '(?s)^\{latitude=(.*), longitude=(.*)\}$', 1)]
        ] AS numbers,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?' AS clock
    FROM reading_texts
)
SELECT * EXCLUDE (utc_text, local_text, numbers, clock),
    {
        number: numbers[1],
        x: numbers[2],
        y: numbers[3],
        utc: CASE WHEN regexp_full_match(utc_text, clock || 'Z')
                  THEN TRY_CAST(utc_text AS TIMESTAMP) END,
        local: CASE WHEN regexp_full_match(local_text, clock || '(Z|[+-]\d\d:\d\d)')
                    THEN TRY_CAST(local_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
    } AS parsed
FROM fields
