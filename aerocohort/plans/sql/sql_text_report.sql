SELECT parameter, CAST(date_trunc('month', parsed.utc) AS DATE) AS month_start,
    count(*) AS row_count, count(parsed.number) AS numbers,
    count(DISTINCT (parsed.x, parsed.y)) FILTER (parsed.x IS NOT NULL AND parsed.y IS NOT NULL)
        AS places,
    avg(parsed.number) AS mean_value, min(parsed.utc) AS first_at, max(parsed.utc) AS last_at
FROM parsed_texts
GROUP BY ALL
