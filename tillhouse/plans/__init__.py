"""End-to-end jobs that read an extract or warehouse and write tables and export files."""
