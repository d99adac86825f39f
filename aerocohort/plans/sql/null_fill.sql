SELECT unique_id, coalesce(COLUMNS(* EXCLUDE (unique_id)), '{}') FROM reading_texts
