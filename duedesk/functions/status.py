"""Item statuses set by the circulation desk. The column is free text, so other values can occur."""

from __future__ import annotations

from pyspark.sql import Column

from duedesk.functions.text import folded

AVAILABLE = "Available"
ON_LOAN = "On Loan"
OVERDUE = "Overdue"
LOST = "Lost"


def has_status(*statuses: str) -> Column:
    """Check whether an item has one of the given statuses, ignoring case and trailing spaces."""
    return folded("current_status").isin([status.lower() for status in statuses])
