-- Each population cell with its centre and its mean over all editions.
SELECT (cell_x + 0.5::DOUBLE) * 1000 / 111319.49::DOUBLE AS centre_x,
    (cell_y + 0.5::DOUBLE) * 1000 / 111319.49::DOUBLE AS centre_y,
    avg(basic_demographic_characteristics) AS size
FROM usable_pixels
WHERE basic_demographic_characteristics IS NOT NULL
GROUP BY cell_x, cell_y
