"""Data quality checks for delivered files, source tables and the warehouse."""
