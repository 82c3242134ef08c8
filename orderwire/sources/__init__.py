"""Table storage and I/O: declared schemas, the warehouse directory and scratch space."""
