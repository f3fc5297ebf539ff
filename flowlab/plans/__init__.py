"""Jobs over the record tables: each function takes (spark, data_dir) and returns a DataFrame."""
