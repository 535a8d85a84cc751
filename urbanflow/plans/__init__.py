"""Named jobs.  Each public job takes (spark, root) where root is the folder
holding the Parquet tables, and returns a DataFrame."""
