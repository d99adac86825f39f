SELECT x, y, day, longitude, latitude, datetime, b4, b3, b2
FROM sample_union
WHERE collection = 'surface'
