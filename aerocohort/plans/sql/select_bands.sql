SELECT image_id, longitude, latitude, time, b4, b3, b2 FROM surface_pixels
