"""I/O for input tables, CSV files, stored tables, scratch space and HTTP."""
