SELECT x, y, longitude, latitude, datetime, basic_demographic_characteristics
FROM (SELECT DISTINCT x, y FROM cohort_rows)
JOIN usable_pixels
    ON collection = 'population' AND cell_x = floor(x / side) AND cell_y = floor(y / side)
