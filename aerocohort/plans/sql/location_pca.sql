WITH moments AS (
    SELECT train_validation_set, avg(y) AS mean_y, avg(x) AS mean_x, var_pop(y) AS yy,
        var_pop(x) AS xx, covar_pop(y, x) AS yx,
        (yy + xx) / 2 + sqrt(pow((yy - xx) / 2, 2) + yx * yx) AS eigenvalue
    FROM cohort_rows
    WHERE cohort_type = 'training'
    GROUP BY train_validation_set
    HAVING count(DISTINCT (x, y)) > 1
),
axes AS (
    SELECT *, if(yy >= xx, eigenvalue - xx, yx) AS along_y, if(yy >= xx, yx, eigenvalue - yy) AS along_x,
        along_y / sqrt(along_y * along_y + along_x * along_x) AS axis_y,
        along_x / sqrt(along_y * along_y + along_x * along_x) AS axis_x,
        sign(if(abs(axis_x) >= abs(axis_y), -axis_x, axis_y)) AS turn
    FROM moments
)
SELECT train_validation_set, x, y, (y - mean_y) * axis_y + (x - mean_x) * axis_x AS pca_lat,
    turn * ((x - mean_x) * axis_y - (y - mean_y) * axis_x) AS pca_lng
FROM (SELECT DISTINCT train_validation_set, x, y FROM cohort_rows)
JOIN axes USING (train_validation_set)
