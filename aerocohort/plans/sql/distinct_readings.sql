SELECT unique_id, date.utc AS date_utc, location, parameter, sourcename FROM single_readings
