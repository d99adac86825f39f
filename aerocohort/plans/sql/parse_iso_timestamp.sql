SELECT unique_id, instant AS utc_instant, local_instant FROM dated_readings
