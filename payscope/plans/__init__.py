"""End-to-end jobs over a data folder: each reads the project's tables and returns a DataFrame."""
