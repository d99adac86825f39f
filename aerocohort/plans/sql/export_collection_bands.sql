WITH bands AS (
    SELECT collection, unnest(names) AS band
    FROM (VALUES
        ('aod', ['optical_depth_047']), ('surface', ['b4', 'b3', 'b2']), ('nightlight', ['avg_rad']),
        ('weather', ['temperature_2m_above_ground', 'relative_humidity_2m_above_ground',
                     'total_precipitation_surface', 'total_cloud_cover_entire_atmosphere',
                     'u_component_of_wind_10m_above_ground', 'v_component_of_wind_10m_above_ground']),
        ('population', ['basic_demographic_characteristics']),
        ('landcover', ['discrete_classification'])
    ) collections(collection, names)
),
numbers AS (
    SELECT * FROM (
        SELECT * EXCLUDE (period, longitude, latitude, time, side, cell_x, cell_y, pixel_day)
        FROM usable_pixels
    ) UNPIVOT INCLUDE NULLS (number FOR band IN (COLUMNS(* EXCLUDE (collection, image_id, datetime))))
)
SELECT collection, band, count(image_id) AS pixels, count(DISTINCT image_id) AS images,
    min(datetime) AS first_time, max(datetime) AS last_time, count(number) AS numbers,
    min(number) AS min_value, max(number) AS max_value
FROM bands
LEFT JOIN numbers USING (collection, band)
GROUP BY ALL
