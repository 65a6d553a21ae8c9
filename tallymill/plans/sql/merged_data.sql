SELECT * EXCLUDE (classification) FROM classified
