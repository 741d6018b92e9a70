"""Audit log ingestion, integrity verification, retention and misuse detection."""
