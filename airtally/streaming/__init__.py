"""Structured Streaming jobs that update tables as flight records and gate events arrive."""
