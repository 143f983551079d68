"""General DataFrame operators: history windows, surrogate keys, skew-safe joins, checks, graphs."""
