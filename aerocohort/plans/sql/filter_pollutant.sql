SELECT * FROM reading_texts WHERE contains(parameter, 'pm25')
