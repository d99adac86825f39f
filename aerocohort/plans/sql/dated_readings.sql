-- Every archived row with its instants, its day and its place, each null where there is none.
SELECT *,
    CASE WHEN regexp_full_match(date.utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')
         THEN TRY_CAST(date.utc AS TIMESTAMP) END AS instant,
    CASE WHEN regexp_full_match(
             date.local, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
         THEN TRY_CAST(date.local AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS local_instant,
    CAST(instant AS DATE) AS day,
    coalesce(isfinite(coordinates.longitude) AND isfinite(coordinates.latitude), false) AS placed,
    CASE WHEN placed THEN coordinates.longitude END AS x,
    CASE WHEN placed THEN coordinates.latitude END AS y,
    abs(x) <= 180 AND abs(y) <= 90 AS on_globe
FROM readings
