SELECT unique_id, coordinates, parsed.x AS x, parsed.y AS y FROM parsed_texts
