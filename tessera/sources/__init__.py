"""Readers of landed lines and tables, parsers, generators and report sinks."""
