"""Data quality audits for a load: cleaning results, rejected records and row reconciliation."""
