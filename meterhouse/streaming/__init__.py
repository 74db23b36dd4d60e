"""Streaming jobs that update tables as bills arrive, with exactly-once semantics across restarts."""
