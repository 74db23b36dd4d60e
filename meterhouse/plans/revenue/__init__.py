"""Revenue metrics for the dashboards."""
