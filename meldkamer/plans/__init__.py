"""Jobs: each reads the tables it needs from a folder and returns a DataFrame."""
