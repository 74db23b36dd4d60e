"""Report file ingestion and export."""
