"""Reports over the stored tables. Each takes DataFrames and returns a DataFrame."""
