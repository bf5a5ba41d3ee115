"""Structured Streaming jobs that keep aggregates and the books table current as files arrive."""
