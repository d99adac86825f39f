SELECT unique_id, location, parameter, country
FROM readings
WHERE list_has_any(string_split(country[2:-2], ','), ['XA', 'XC'])
