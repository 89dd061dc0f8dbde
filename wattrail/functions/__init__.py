"""Column-level building blocks: the signal catalog, text, time and geo expressions."""
