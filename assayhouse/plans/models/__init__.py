"""Baseline models for the audit scans, regression checks and access reviews.

Floating-point sums vary in their last digits depending on task completion order. Model parameters
are therefore rounded to a few decimals, so that scores are reproducible for the same input.
"""

PARAMETER_DECIMALS = 5
