SELECT unique_id, location, x, y FROM dated_readings WHERE placed
