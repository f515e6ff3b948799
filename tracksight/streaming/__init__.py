"""Structured Streaming jobs that keep keyed raw tables current."""
