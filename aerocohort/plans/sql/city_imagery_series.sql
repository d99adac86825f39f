WITH places AS (
    SELECT DISTINCT city_name, x, y
    FROM clean_readings, (VALUES ('Tavrenmoor'), ('Port Ulmeqi')) cities(city_name)
    WHERE list_contains(string_split(city[2:-2], ','), city_name)
),
cells AS (
    SELECT DISTINCT city_name, collection,
        TRY_CAST(floor(x / side) AS BIGINT) AS cell_x, TRY_CAST(floor(y / side) AS BIGINT) AS cell_y
    FROM places, (SELECT DISTINCT collection, side FROM usable_pixels)
),
own_pixels AS (
    SELECT * EXCLUDE (collection, period, image_id, longitude, latitude, time, side, datetime)
    FROM cells JOIN usable_pixels USING (collection, cell_x, cell_y)
    WHERE period IS NULL OR year(pixel_day) = 2023
)
SELECT city_name, band, pixel_day AS day, count(*) AS samples,
    count(DISTINCT (cell_x, cell_y)) AS cells, avg(number) AS mean_value
FROM (
    UNPIVOT own_pixels ON COLUMNS(* EXCLUDE (city_name, cell_x, cell_y, pixel_day))
    INTO NAME band VALUE number
)
GROUP BY ALL
