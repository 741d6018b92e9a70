"""Storage for job output: tables with atomic commits and shared scratch space."""
