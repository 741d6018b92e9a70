"""Customer loads for the bronze, silver and gold layers, and load reconciliation."""
