"""DataFrame-to-DataFrame operators: each takes tables and returns a lazy result."""
