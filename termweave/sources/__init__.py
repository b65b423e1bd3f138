"""Reading input tables and storing indexes, results and intermediate data."""
