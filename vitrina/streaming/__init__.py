"""Structured Streaming versions of the daily sales count, the interaction
table and the recommendation look-up, with restart-safe sinks."""
