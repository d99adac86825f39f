SELECT * EXCLUDE (usable) FROM located_pixels WHERE usable
