SELECT message_id, x, y, value,
    (SELECT avg(basic_demographic_characteristics) FROM usable_pixels
     WHERE collection = 'population' AND cell_x = floor(x / (1000 / 111319.49::DOUBLE))
         AND cell_y = floor(y / (1000 / 111319.49::DOUBLE))
    ) AS basic_demographic_characteristics_mean,
    (SELECT avg(discrete_classification) FROM usable_pixels
     WHERE collection = 'landcover' AND cell_x = floor(x / (100 / 111319.49::DOUBLE))
         AND cell_y = floor(y / (100 / 111319.49::DOUBLE))
    ) AS discrete_classification_mean
FROM sound_messages
WHERE isfinite(x) AND isfinite(y)
