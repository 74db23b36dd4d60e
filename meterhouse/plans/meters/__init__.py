"""Meter analysis on observed readings, without imputation or capping."""
