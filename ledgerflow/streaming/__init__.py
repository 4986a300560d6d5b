"""Structured Streaming versions of the daily batch, for feeds that arrive continuously."""
