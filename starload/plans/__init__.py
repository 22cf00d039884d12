"""Jobs: each reads the extract and stored tables of a folder and returns a DataFrame."""
