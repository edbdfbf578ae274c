"""I/O for tables, CSV exports, reports and the shared working folder."""
