SELECT unique_id, location, parameter, city
FROM readings
WHERE list_has_any(string_split(city[2:-2], ','), ['Tavrenmoor', 'Élzuvane'])
