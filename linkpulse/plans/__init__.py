"""Jobs: read the tables under a data folder, run operators, return a DataFrame."""
