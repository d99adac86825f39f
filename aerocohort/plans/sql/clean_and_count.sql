SELECT * FROM filter_counts
