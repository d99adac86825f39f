WITH records AS (
    SELECT path, unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+')[2:]) AS record
    FROM bucket_files
    WHERE starts_with(path, 'results/cohorts/') AND ends_with(path, '.csv')
),
split AS (
    SELECT path,
        [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records
),
padded AS (SELECT path, list_resize(fields, 10, '') AS f FROM split WHERE len(fields) <= 10)
SELECT path, f[1] AS date, f[2] AS parameter, f[3] AS location, f[4] AS value, f[5] AS unit,
    f[6] AS city, f[7] AS country, f[8] AS coordinates, f[9] AS sourcetype, f[10] AS mobile
FROM padded
