-- The samples reduced to their place, their day and the thirteen bands.
SELECT * EXCLUDE (collection, longitude, latitude, datetime) FROM place_day_samples
