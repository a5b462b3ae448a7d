"""Structured Streaming versions of the jobs that keep results current."""
