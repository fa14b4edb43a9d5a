"""Data sources and sinks: topics, tables, response files and CSV exports."""
