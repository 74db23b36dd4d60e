"""Cleaning of landing data: parsing, deduplication, repairs and charge calculation."""
