"""Batch jobs (``jobs``) and queries over stored tables (``*_queries``)."""
