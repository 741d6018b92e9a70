"""General-purpose, skew-resistant DataFrame operators. None sends all rows for a key to a single task."""
