"""Structured Streaming forms: sinks, file streams and keyed state."""
