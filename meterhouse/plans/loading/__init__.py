"""Setting up, loading and refreshing the warehouse."""
