-- The pixels of all collections that have a place and a time, with cell, day and parsed bands.
WITH stacked AS (
    SELECT 'aod' AS collection, 1000::DOUBLE AS resolution, 2 AS period,
        optical_depth_047 IS NOT NULL AS usable, image_id, longitude, latitude, time, optical_depth_047
    FROM aod_pixels
    UNION ALL BY NAME
    SELECT 'surface' AS collection, 30 AS resolution, 8 AS period,
        (b4 || b3 || b2) IS NOT NULL AS usable, image_id, longitude, latitude, time, b4, b3, b2
    FROM surface_pixels
    UNION ALL BY NAME
    SELECT 'nightlight' AS collection, 463.83 AS resolution, 30 AS period,
        avg_rad IS NOT NULL AS usable, image_id, longitude, latitude, time, avg_rad
    FROM nightlight_pixels
    UNION ALL BY NAME
    SELECT 'weather' AS collection, 27830 AS resolution, 1 AS period,
        (temperature_2m_above_ground || relative_humidity_2m_above_ground
         || total_precipitation_surface || total_cloud_cover_entire_atmosphere
         || u_component_of_wind_10m_above_ground || v_component_of_wind_10m_above_ground
        ) IS NOT NULL AS usable, *
    FROM weather_pixels
    UNION ALL BY NAME
    SELECT 'population' AS collection, 1000 AS resolution,
        basic_demographic_characteristics IS NOT NULL AS usable, *
    FROM population_pixels
    UNION ALL BY NAME
    SELECT 'landcover' AS collection, 100 AS resolution,
        discrete_classification IS NOT NULL AS usable, *
    FROM landcover_pixels
)
SELECT collection, period, usable, image_id, longitude, latitude, time,
    resolution / 111319.49::DOUBLE AS side,
    TRY_CAST(floor(longitude / side) AS BIGINT) AS cell_x,
    TRY_CAST(floor(latitude / side) AS BIGINT) AS cell_y,
    epoch_ms(time) AS datetime,
    CAST(epoch_ms(time) AS DATE) AS pixel_day,
    list_filter([TRY_CAST(regexp_extract(
        COLUMNS(* EXCLUDE (collection, resolution, period, usable, image_id, longitude, latitude, time)),
        '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)], lambda n: isfinite(n))[1]
FROM stacked
WHERE isfinite(longitude) AND isfinite(latitude) AND time IS NOT NULL
