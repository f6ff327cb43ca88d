"""Storage I/O for raw tables, CSV feeds, the warehouse and scratch space."""
