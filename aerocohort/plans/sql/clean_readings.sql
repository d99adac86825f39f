-- The distinct, plausible readings of the target pollutant that have an instant and a place.
SELECT * FROM single_readings
WHERE contains(parameter, 'pm25') AND value BETWEEN 0 AND 500 AND instant IS NOT NULL AND placed
