SELECT * FROM place_day_samples SEMI JOIN cohort_rows USING (x, y, day)
