"""Readers of the landed feeds, the CSV dialect and the versioned table store."""
