"""Structured Streaming jobs over a directory that keeps receiving log files."""
