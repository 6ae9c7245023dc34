"""Jobs: each reads the delivered tables under a base folder and returns a DataFrame."""
