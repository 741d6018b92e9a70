"""Privacy: data minimization and data subject request handling."""
