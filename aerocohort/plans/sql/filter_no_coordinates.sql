SELECT * FROM reading_texts WHERE coordinates <> '{}'
