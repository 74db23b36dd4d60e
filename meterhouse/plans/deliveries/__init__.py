"""Incremental loads: applying one delivery to a loaded warehouse without reloading history."""
