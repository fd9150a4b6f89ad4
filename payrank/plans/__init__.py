"""User-level jobs.  Every job takes (spark, tables_dir) and returns a DataFrame."""
