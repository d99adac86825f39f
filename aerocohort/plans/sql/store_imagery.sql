SELECT collection, greatest(least(year(pixel_day), 2100), 1970)::INTEGER AS year,
    count(*) AS pixels, count(DISTINCT image_id) AS images
FROM usable_pixels
GROUP BY ALL
