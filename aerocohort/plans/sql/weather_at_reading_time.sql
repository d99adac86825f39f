WITH observations AS (
    SELECT cell_x, cell_y, datetime, avg(t) AS t, avg(u) AS u, avg(v) AS v
    FROM (
        SELECT *, temperature_2m_above_ground AS t, u_component_of_wind_10m_above_ground AS u,
            v_component_of_wind_10m_above_ground AS v
        FROM usable_pixels
    )
    WHERE t IS NOT NULL AND u IS NOT NULL AND v IS NOT NULL
    GROUP BY ALL
),
around AS (
    SELECT unique_id, instant,
        arg_max(o, datetime) FILTER (datetime <= instant) AS a,
        arg_min(o, datetime) FILTER (datetime >= instant) AS b
    FROM clean_readings
    LEFT JOIN observations o
        ON cell_x = floor(x / (27830 / 111319.49::DOUBLE))
        AND cell_y = floor(y / (27830 / 111319.49::DOUBLE))
        AND datetime BETWEEN instant - INTERVAL 6 HOUR AND instant + INTERVAL 6 HOUR
    GROUP BY unique_id, instant
),
weighted AS (
    SELECT *, if(a.datetime = b.datetime, 0,
                 epoch(instant - a.datetime) / epoch(b.datetime - a.datetime)) AS w
    FROM around
)
SELECT unique_id, (1 - w) * a.t + w * b.t AS temperature,
    sqrt(pow((1 - w) * a.u + w * b.u, 2) + pow((1 - w) * a.v + w * b.v, 2)) AS wind_speed
FROM weighted
