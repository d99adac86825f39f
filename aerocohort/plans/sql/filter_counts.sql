WITH progress AS (
    SELECT CASE WHEN contains(parameter, 'pm25') IS NOT TRUE THEN 0
                WHEN coordinates IS NULL OR coordinates = '{}' THEN 1
                WHEN parsed.number IS NULL OR parsed.number > 500 THEN 2
                WHEN parsed.number < 0 THEN 3
                WHEN parsed.x IS NULL OR parsed.y IS NULL THEN 4
                ELSE 5 END AS last_step
    FROM parsed_texts
)
SELECT step, step_name,
    (SELECT count(*) FROM progress WHERE last_step >= step) AS rows_left,
    (SELECT count(*) FROM progress WHERE last_step = step - 1) AS rows_dropped
FROM (VALUES (0, 'input'), (1, 'pollutant'), (2, 'coordinates'), (3, 'extreme'),
             (4, 'non_negative'), (5, 'valid_point')) steps(step, step_name)
