"""I/O for input tables, job results, and intermediate or incrementally updated tables."""
