SELECT * EXCLUDE (parsed) FROM parsed_texts WHERE parsed.number <= 500
