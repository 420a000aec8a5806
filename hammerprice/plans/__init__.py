"""End-to-end jobs over a market folder: each reads the tables and returns a DataFrame."""
