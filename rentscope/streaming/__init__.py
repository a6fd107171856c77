"""Structured Streaming jobs that keep the store and the cleaned table current as files arrive."""
