WITH classed AS (
    SELECT train_validation_set, cohort_type, g.collection,
        EXISTS (FROM place_day_samples s
                WHERE s.collection = g.collection AND s.x = c.x AND s.y = c.y AND s.day = c.day
        ) AS matched,
        EXISTS (FROM usable_pixels p
                WHERE p.collection = g.collection
                    AND cell_x = floor(c.x / (resolution / 111319.49::DOUBLE))
                    AND cell_y = floor(c.y / (resolution / 111319.49::DOUBLE))
        ) AS imaged
    FROM cohort_rows c,
    (VALUES ('aod', 1000::DOUBLE), ('surface', 30), ('nightlight', 463.83), ('weather', 27830),
            ('population', 1000), ('landcover', 100)) g(collection, resolution)
)
SELECT train_validation_set, cohort_type, collection, count(*) FILTER (matched) AS covered,
    count(*) FILTER (imaged AND NOT matched) AS other_time, count(*) FILTER (NOT imaged) AS no_pixel,
    covered / count(*) AS covered_share
FROM classed
GROUP BY train_validation_set, cohort_type, collection
