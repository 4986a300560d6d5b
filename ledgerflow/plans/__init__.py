"""Jobs that wire sources, operators and sinks into runnable queries and stages."""
