"""Tenant history, statements and duplicate registration detection."""
