"""Governance policy thresholds, deadlines and labels."""

from datetime import timedelta
from decimal import Decimal

# Data quality. Rates use Decimal to avoid floating-point error for values exactly at a threshold.
MAX_NULL_RATE = Decimal("0.05")
MIN_PASS_RATE = Decimal("0.995")
FRESHNESS_LIMITS = {
    "bronze": timedelta(minutes=15),
    "silver": timedelta(hours=1),
    "gold": timedelta(hours=24),
}
INCIDENT_DEADLINE = timedelta(hours=72)
PUBLISHED = "published"
DQ_FAILED = "DQ-failed"

# Catalog and privacy.
CLASSIFICATIONS = ("public", "confidential", "pii")
RESTRICTED_CLASSIFICATIONS = ("confidential", "pii")
APPROVED_TRANSFER_MECHANISMS = ("scc", "adequacy", "consent")
SUBJECT_REQUEST_DEADLINE = timedelta(days=30)
MIN_GROUP_SIZE = 5
MIN_RISKS_FOR_ASSESSMENT = 2

# Access and audit.
PRIVILEGED_ACTIONS = ("admin", "ddl")
PRIVILEGED_REVIEW_MONTHS = 3
GENERAL_REVIEW_MONTHS = 12
REVIEW_NOTICE = timedelta(days=7)
REVIEW_RESPONSE_DEADLINE = timedelta(days=7)
MAX_EXCEPTION_DAYS = 90
EXCEPTION_APPROVERS = ("owner", "compliance")
MIN_LOG_RETENTION_DAYS = 365
