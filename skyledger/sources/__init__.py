"""I/O for input tables, CSV files, topics, databases, the warehouse and scratch space."""
