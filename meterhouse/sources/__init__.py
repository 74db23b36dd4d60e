"""Data sources and sinks: landing tables, report files, the warehouse and databases."""
