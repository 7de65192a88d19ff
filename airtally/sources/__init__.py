"""I/O for reading incoming files and stored data, and for writing tables."""
