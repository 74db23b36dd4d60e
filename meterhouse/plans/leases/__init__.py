"""Reconciling bills against leases: billing coverage and unit occupancy."""
