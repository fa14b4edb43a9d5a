"""Structured Streaming jobs. Each takes streaming DataFrames, its sinks and a ``Progress``."""
