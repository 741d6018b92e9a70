"""Approximate monitoring metrics, computed from small mergeable sketches to avoid shuffling rows."""
