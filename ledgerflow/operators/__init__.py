"""DataFrame-to-DataFrame operators of the daily batch."""
