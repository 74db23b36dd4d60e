"""Batch jobs, organized by subject area.

Each module has DataFrame transformations, which contain the logic, and entry points taking
`(spark, data_dir)`, which apply those transformations to a folder of landing tables.
"""
