"""Structured Streaming jobs that keep county-derived tables current as files arrive."""
