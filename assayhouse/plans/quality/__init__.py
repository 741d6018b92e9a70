"""Data quality: checks on exports and files, the publishing gate, and monitoring of load runs."""
