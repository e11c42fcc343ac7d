"""Jobs: each reads the input tables of a data folder and returns a report."""
