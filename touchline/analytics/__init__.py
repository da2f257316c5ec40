"""Reports on the gold layer. Each takes a stored or derived star schema and returns a DataFrame."""
