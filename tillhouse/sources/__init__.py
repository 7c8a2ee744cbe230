"""I/O for input tables, CSV extracts and reports, persisted tables and scratch storage."""
