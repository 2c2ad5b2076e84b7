"""Named jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame."""
