"""Jobs over a data folder: each function takes (spark, base_dir), reads the
tables it needs, runs the operators and returns a DataFrame."""
