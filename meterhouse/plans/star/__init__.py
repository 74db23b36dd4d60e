"""The star schema: three dimensions, the fact table, and the wide table that joins them."""
