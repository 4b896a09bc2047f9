"""Jobs: each reads a source or lake root, runs operators, writes what it must and returns a DataFrame."""
