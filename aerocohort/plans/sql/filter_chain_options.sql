SELECT unique_id, parameter, parsed.number AS value, coordinates, country, city
FROM parsed_texts
WHERE contains(parameter, 'pm') AND coordinates <> '{}' AND parsed.number >= 0
    AND list_has_any(string_split(country[2:-2], ','), ['XA', 'XB'])
    AND list_has_any(string_split(city[2:-2], ','), ['Tavrenmoor', 'Élzuvane', 'Korvassel'])
