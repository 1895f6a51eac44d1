"""I/O for input tables, catalog tables, CSV files and job directories."""
