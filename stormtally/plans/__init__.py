"""Query entry points: each takes (spark, tables_dir, ...) and returns a DataFrame."""
